-- Per cohort month of first gifts: donors, and the share who gave again within 30, 90 and 365 days.
-- Refunds are no gifts; a share is NULL until its window has passed for the whole cohort.
WITH g AS (
  SELECT donor_id, donated_at FROM donations
  WHERE donor_id IS NOT NULL AND amount_cents > 0 AND donated_at < TIMESTAMP '2025-01-01'),
f AS (
  SELECT donor_id, min(donated_at) AS first_at FROM g GROUP BY donor_id),
nxt AS (
  SELECT f.donor_id, f.first_at, min(g.donated_at) FILTER (WHERE g.donated_at > f.first_at) AS next_at
  FROM f JOIN g USING (donor_id) GROUP BY f.donor_id, f.first_at),
d AS (
  SELECT date_trunc('month', first_at)::DATE AS cohort_month,
         epoch_us(next_at) - epoch_us(first_at) AS delay_us
  FROM nxt),
s AS (
  SELECT cohort_month,
         count(*)::BIGINT AS n_donors,
         avg(CASE WHEN delay_us <= 30 * 86400000000 THEN 1.0 ELSE 0.0 END)::DOUBLE AS r30,
         avg(CASE WHEN delay_us <= 90 * 86400000000 THEN 1.0 ELSE 0.0 END)::DOUBLE AS r90,
         avg(CASE WHEN delay_us <= 365 * 86400000000 THEN 1.0 ELSE 0.0 END)::DOUBLE AS r365
  FROM d GROUP BY cohort_month)
SELECT cohort_month, n_donors,
       CASE WHEN cohort_month + INTERVAL 1 MONTH + INTERVAL 30 DAY <= DATE '2025-01-01' THEN r30 END AS retained_30d,
       CASE WHEN cohort_month + INTERVAL 1 MONTH + INTERVAL 90 DAY <= DATE '2025-01-01' THEN r90 END AS retained_90d,
       CASE WHEN cohort_month + INTERVAL 1 MONTH + INTERVAL 365 DAY <= DATE '2025-01-01' THEN r365 END AS retained_365d
FROM s
