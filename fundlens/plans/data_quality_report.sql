-- Rows failing each data-quality check, zeros included.
WITH d AS (SELECT d.*, c.posted_at AS c_posted, c.campaign_id AS c_id FROM donations d LEFT JOIN campaigns c USING (campaign_id)),
u AS (SELECT u.*, c.campaign_id AS c_id FROM campaign_updates u LEFT JOIN campaigns c USING (campaign_id))
SELECT 'campaigns' AS table_name, 'null_target' AS check_name, count(*) FILTER (WHERE target_cents IS NULL)::BIGINT AS n_rows FROM campaigns
UNION ALL SELECT 'campaigns', 'nonpositive_target', count(*) FILTER (WHERE target_cents <= 0) FROM campaigns
UNION ALL SELECT 'campaigns', 'funded_before_posted', count(*) FILTER (WHERE funded_at < posted_at) FROM campaigns
UNION ALL SELECT 'donations', 'repeated_id', count(*) - count(DISTINCT donation_id) FROM donations
UNION ALL SELECT 'donations', 'orphan_campaign', count(*) FILTER (WHERE c_id IS NULL) FROM d
UNION ALL SELECT 'donations', 'null_donor', count(*) FILTER (WHERE donor_id IS NULL) FROM donations
UNION ALL SELECT 'donations', 'negative_amount', count(*) FILTER (WHERE amount_cents < 0) FROM donations
UNION ALL SELECT 'donations', 'zero_amount', count(*) FILTER (WHERE amount_cents = 0) FROM donations
UNION ALL SELECT 'donations', 'null_tip', count(*) FILTER (WHERE tip_cents IS NULL) FROM donations
UNION ALL SELECT 'donations', 'before_posting', count(*) FILTER (WHERE donated_at < c_posted) FROM d
UNION ALL SELECT 'donations', 'late_arrival', count(*) FILTER (WHERE epoch_us(recorded_at) - epoch_us(donated_at) > 86400000000) FROM donations
UNION ALL SELECT 'campaign_updates', 'repeated_id', count(*) - count(DISTINCT change_id) FROM campaign_updates
UNION ALL SELECT 'campaign_updates', 'unknown_campaign', count(*) FILTER (WHERE c_id IS NULL) FROM u
UNION ALL SELECT 'campaign_updates', 'untidy_op', count(*) FILTER (WHERE op <> lower(regexp_replace(op, '^\s+|\s+$', '', 'g'))) FROM campaign_updates
UNION ALL SELECT 'campaign_updates', 'unknown_op', count(*) FILTER (WHERE lower(regexp_replace(op, '^\s+|\s+$', '', 'g')) NOT IN ('update', 'delete')) FROM campaign_updates
