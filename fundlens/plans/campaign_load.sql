-- Valid campaign rows: id and posting time present, id on exactly one row.
SELECT campaign_id, target_cents, posted_at, funded_at FROM campaigns
WHERE campaign_id IS NOT NULL AND posted_at IS NOT NULL
  AND campaign_id IN (SELECT campaign_id FROM campaigns GROUP BY campaign_id HAVING count(*) = 1)
