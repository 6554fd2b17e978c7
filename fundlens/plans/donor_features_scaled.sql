-- Standardised features scaled onto [-1, 1].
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
lg AS (
  SELECT donor_id,
         CASE WHEN dollars_per_day + 1e-6 > 0 THEN ln(dollars_per_day + 1e-6) END AS dollars_per_day,
         CASE WHEN mean_gap_days + 1e-6 > 0 THEN ln(mean_gap_days + 1e-6) END AS mean_gap_days,
         CASE WHEN gifts_per_day + 1e-6 > 0 THEN ln(gifts_per_day + 1e-6) END AS gifts_per_day,
         CASE WHEN tip_ratio + 1e-6 > 0 THEN ln(tip_ratio + 1e-6) END AS tip_ratio
  FROM f),
ms AS (
  SELECT avg(dollars_per_day) m1, stddev_samp(dollars_per_day) s1, avg(mean_gap_days) m2, stddev_samp(mean_gap_days) s2,
         avg(gifts_per_day) m3, stddev_samp(gifts_per_day) s3, avg(tip_ratio) m4, stddev_samp(tip_ratio) s4 FROM lg),
sd AS (
  SELECT donor_id,
         CASE WHEN dollars_per_day IS NULL THEN NULL WHEN s1 IS NULL OR s1 = 0 THEN 0.0 ELSE (dollars_per_day - m1) / s1 END AS dollars_per_day,
         CASE WHEN mean_gap_days IS NULL THEN NULL WHEN s2 IS NULL OR s2 = 0 THEN 0.0 ELSE (mean_gap_days - m2) / s2 END AS mean_gap_days,
         CASE WHEN gifts_per_day IS NULL THEN NULL WHEN s3 IS NULL OR s3 = 0 THEN 0.0 ELSE (gifts_per_day - m3) / s3 END AS gifts_per_day,
         CASE WHEN tip_ratio IS NULL THEN NULL WHEN s4 IS NULL OR s4 = 0 THEN 0.0 ELSE (tip_ratio - m4) / s4 END AS tip_ratio
  FROM lg, ms),
mm AS (
  SELECT min(dollars_per_day) a1, max(dollars_per_day) b1, min(mean_gap_days) a2, max(mean_gap_days) b2,
         min(gifts_per_day) a3, max(gifts_per_day) b3, min(tip_ratio) a4, max(tip_ratio) b4 FROM sd),
sc AS (
  SELECT donor_id,
         CASE WHEN dollars_per_day IS NULL THEN NULL WHEN b1 = a1 THEN 0.0 ELSE (2 * dollars_per_day - b1 - a1) / (b1 - a1) END AS dollars_per_day,
         CASE WHEN mean_gap_days IS NULL THEN NULL WHEN b2 = a2 THEN 0.0 ELSE (2 * mean_gap_days - b2 - a2) / (b2 - a2) END AS mean_gap_days,
         CASE WHEN gifts_per_day IS NULL THEN NULL WHEN b3 = a3 THEN 0.0 ELSE (2 * gifts_per_day - b3 - a3) / (b3 - a3) END AS gifts_per_day,
         CASE WHEN tip_ratio IS NULL THEN NULL WHEN b4 = a4 THEN 0.0 ELSE (2 * tip_ratio - b4 - a4) / (b4 - a4) END AS tip_ratio
  FROM sd, mm)
SELECT * FROM sc
