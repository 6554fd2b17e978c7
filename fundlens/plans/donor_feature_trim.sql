-- Donors kept per feature by sorted position: floor(0.1 n) < p < floor(0.9 n).
WITH st AS (
  SELECT donor_id, count(*) AS n, sum(amount_cents)::BIGINT AS raised, min(donated_at) AS first_at, max(donated_at) AS last_at,
         sum(tip_cents)::BIGINT AS tips,
         (epoch_us(TIMESTAMP '2025-01-01 00:00:00') - epoch_us(min(donated_at))) // 86400000000 AS days
  FROM donations WHERE donor_id IS NOT NULL GROUP BY donor_id),
f AS (
  SELECT donor_id,
         CASE WHEN days = 0 THEN NULL ELSE raised / 100.0 / days END AS dollars_per_day,
         CASE WHEN n = 1 THEN NULL ELSE date_diff('day', first_at::DATE, last_at::DATE)::DOUBLE / (n - 1) END AS mean_gap_days,
         CASE WHEN days = 0 THEN NULL ELSE n::DOUBLE / days END AS gifts_per_day,
         CASE WHEN raised = 0 THEN NULL ELSE tips::DOUBLE / raised END AS tip_ratio
  FROM st),
lf AS (
  SELECT 'dollars_per_day' AS feature, donor_id, dollars_per_day AS value FROM f
  UNION ALL SELECT 'mean_gap_days', donor_id, mean_gap_days FROM f
  UNION ALL SELECT 'gifts_per_day', donor_id, gifts_per_day FROM f
  UNION ALL SELECT 'tip_ratio', donor_id, tip_ratio FROM f),
rk AS (
  SELECT *, row_number() OVER (PARTITION BY feature ORDER BY value ASC NULLS LAST, donor_id) - 1 AS p,
         count(*) OVER (PARTITION BY feature) AS n
  FROM lf),
kept AS (SELECT feature, donor_id, value FROM rk WHERE floor(0.1 * n) < p AND p < floor(0.9 * n))
SELECT * FROM kept
