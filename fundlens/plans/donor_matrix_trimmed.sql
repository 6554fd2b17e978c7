-- Points from trimmed features, logged, standardised and scaled.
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
kept AS (SELECT feature, donor_id, value FROM rk WHERE floor(0.1 * n) < p AND p < floor(0.9 * n)),
al AS (
  SELECT donor_id,
         max(value) FILTER (WHERE feature = 'dollars_per_day') AS x1, max(value) FILTER (WHERE feature = 'mean_gap_days') AS x2,
         max(value) FILTER (WHERE feature = 'gifts_per_day') AS x3, max(value) FILTER (WHERE feature = 'tip_ratio') AS x4
  FROM kept GROUP BY donor_id),
lg AS (
  SELECT donor_id,
         CASE WHEN x1 + 1e-6 > 0 THEN ln(x1 + 1e-6) END AS x1, CASE WHEN x2 + 1e-6 > 0 THEN ln(x2 + 1e-6) END AS x2,
         CASE WHEN x3 + 1e-6 > 0 THEN ln(x3 + 1e-6) END AS x3, CASE WHEN x4 + 1e-6 > 0 THEN ln(x4 + 1e-6) END AS x4
  FROM al),
ms AS (SELECT avg(x1) m1, stddev_samp(x1) s1, avg(x2) m2, stddev_samp(x2) s2, avg(x3) m3, stddev_samp(x3) s3, avg(x4) m4, stddev_samp(x4) s4 FROM lg),
sd AS (
  SELECT donor_id,
         CASE WHEN x1 IS NULL THEN NULL WHEN s1 IS NULL OR s1 = 0 THEN 0.0 ELSE (x1 - m1) / s1 END AS x1,
         CASE WHEN x2 IS NULL THEN NULL WHEN s2 IS NULL OR s2 = 0 THEN 0.0 ELSE (x2 - m2) / s2 END AS x2,
         CASE WHEN x3 IS NULL THEN NULL WHEN s3 IS NULL OR s3 = 0 THEN 0.0 ELSE (x3 - m3) / s3 END AS x3,
         CASE WHEN x4 IS NULL THEN NULL WHEN s4 IS NULL OR s4 = 0 THEN 0.0 ELSE (x4 - m4) / s4 END AS x4
  FROM lg, ms),
mm AS (SELECT min(x1) a1, max(x1) b1, min(x2) a2, max(x2) b2, min(x3) a3, max(x3) b3, min(x4) a4, max(x4) b4 FROM sd)
SELECT donor_id AS id,
       [CASE WHEN b1 = a1 THEN 0.0 ELSE (2 * x1 - b1 - a1) / (b1 - a1) END,
        CASE WHEN b2 = a2 THEN 0.0 ELSE (2 * x2 - b2 - a2) / (b2 - a2) END,
        CASE WHEN b3 = a3 THEN 0.0 ELSE (2 * x3 - b3 - a3) / (b3 - a3) END,
        CASE WHEN b4 = a4 THEN 0.0 ELSE (2 * x4 - b4 - a4) / (b4 - a4) END] AS features
FROM sd, mm
WHERE x1 IS NOT NULL AND x2 IS NOT NULL AND x3 IS NOT NULL AND x4 IS NOT NULL
