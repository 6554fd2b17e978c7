-- Sum of every gift to campaigns that exist.
SELECT sum(amount_cents)::BIGINT AS raised_cents
FROM donations WHERE campaign_id IN (SELECT campaign_id FROM campaigns)
