-- First time each campaign's running total of distinct gifts reached its positive target.
WITH dd AS (SELECT * FROM donations QUALIFY row_number() OVER (PARTITION BY donation_id ORDER BY recorded_at) = 1),
r AS (
  SELECT d.campaign_id, d.donated_at, c.target_cents, c.posted_at,
         sum(d.amount_cents) OVER (PARTITION BY d.campaign_id ORDER BY d.donated_at) AS cum
  FROM dd d JOIN campaigns c USING (campaign_id) WHERE c.target_cents > 0),
m AS (SELECT campaign_id, posted_at, min(donated_at) AS reached_at FROM r WHERE cum >= target_cents GROUP BY campaign_id, posted_at)
SELECT campaign_id, reached_at,
       (epoch_us(reached_at) - epoch_us(posted_at)) / 3600000000.0 AS hours_to_target
FROM m
