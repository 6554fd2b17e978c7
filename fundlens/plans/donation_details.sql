-- Each gift with its share of target and delay after posting.
SELECT d.donor_id, d.campaign_id, c.target_cents / 100.0 AS target_dollars,
       CASE WHEN c.target_cents = 0 THEN NULL ELSE d.amount_cents::DOUBLE / c.target_cents END AS pct_of_target,
       (epoch_us(d.donated_at) - epoch_us(c.posted_at)) / 3.6e9 AS hours_after_posted
FROM donations d JOIN campaigns c USING (campaign_id)
