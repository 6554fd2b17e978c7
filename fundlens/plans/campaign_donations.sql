-- Gifts to campaigns that exist; repeated rows all appear.
SELECT d.donor_id, d.donated_at, d.amount_cents, d.campaign_id
FROM donations d
WHERE d.campaign_id IN (SELECT campaign_id FROM campaigns)
