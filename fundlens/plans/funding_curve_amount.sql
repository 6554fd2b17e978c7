-- Cumulative dollars over hours since posting for cleanly funded campaigns.
WITH j AS (
  SELECT d.donor_id, d.campaign_id, d.amount_cents, d.donated_at, c.target_cents, c.posted_at
  FROM donations d JOIN campaigns c USING (campaign_id)),
r AS (
  SELECT *, sum(amount_cents) OVER (PARTITION BY campaign_id ORDER BY donated_at)::BIGINT AS cum,
         (epoch_us(donated_at) - epoch_us(posted_at)) / 3.6e9 AS h
  FROM j),
w AS (
  SELECT *, max(cum) OVER (PARTITION BY campaign_id) AS peak, sum(amount_cents) OVER (PARTITION BY campaign_id)::BIGINT AS total,
         min(h) OVER (PARTITION BY campaign_id) AS min_h, max(h) OVER (PARTITION BY campaign_id) AS max_h,
         min(donated_at) OVER (PARTITION BY campaign_id) AS first_at,
         count(*) OVER (PARTITION BY campaign_id)::BIGINT AS n
  FROM r)
SELECT donor_id, campaign_id, cum / 100.0 AS cum_dollars, h AS hours_after_posted, n AS n_donations
FROM w WHERE target_cents <> 0 AND abs(peak - target_cents)::DOUBLE / target_cents < 0.1 AND min_h > 0 AND max_h > 37.84
