-- Smallest gift per campaign id.
SELECT campaign_id, min(amount_cents) AS min_cents FROM donations GROUP BY campaign_id
