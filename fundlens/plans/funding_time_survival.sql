-- Share of campaigns still short of their target after each day since posting.
WITH d AS (
  SELECT DISTINCT ON (donation_id) * FROM donations WHERE donated_at < TIMESTAMP '2025-01-01' ORDER BY donation_id, recorded_at),
c AS (
  SELECT * FROM campaigns WHERE target_cents > 0 AND posted_at < TIMESTAMP '2025-01-01'),
r AS (
  SELECT campaign_id, target_cents, donated_at, sum(amount_cents) OVER (PARTITION BY campaign_id ORDER BY donated_at) AS cum
  FROM d JOIN c USING (campaign_id)),
m AS (
  SELECT campaign_id, min(donated_at) AS reached_at FROM r WHERE cum >= target_cents GROUP BY campaign_id),
s AS (
  SELECT greatest(0, (epoch_us(coalesce(reached_at, TIMESTAMP '2025-01-01')) - epoch_us(posted_at)) // 86400000000) AS day,
         reached_at IS NOT NULL AS reached
  FROM c LEFT JOIN m USING (campaign_id)),
g AS (
  SELECT day, count(*) AS n, count(*) FILTER (WHERE reached) AS n_reached FROM s GROUP BY day),
k AS (
  SELECT day, n_reached, sum(n) OVER (ORDER BY day ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS n_at_risk FROM g)
SELECT day::INT AS day, n_at_risk::BIGINT AS n_at_risk, n_reached::BIGINT AS n_reached,
       product(1 - n_reached / n_at_risk) OVER (ORDER BY day) AS share_open
FROM k WHERE n_reached > 0
