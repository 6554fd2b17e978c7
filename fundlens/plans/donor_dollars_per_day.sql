-- Dollars given per whole day since the first gift.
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
  FROM st)
SELECT donor_id, dollars_per_day FROM f
