-- Running totals from each campaign's smallest gift up; equal amounts share a total.
SELECT d.campaign_id, c.target_cents,
       sum(d.amount_cents) OVER (PARTITION BY d.campaign_id ORDER BY d.amount_cents)::BIGINT AS cum_cents
FROM donations d JOIN campaigns c USING (campaign_id)
