-- Every campaign with its target and posting time.
SELECT campaign_id, target_cents, posted_at FROM campaigns
