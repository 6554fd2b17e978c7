-- Gift rows per campaign id as recorded.
SELECT campaign_id, count(*)::BIGINT AS n_donations FROM donations GROUP BY campaign_id
