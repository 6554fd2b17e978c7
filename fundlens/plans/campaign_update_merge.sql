-- Latest change per known campaign wins; deletes remove the campaign.
WITH u AS (
  SELECT DISTINCT change_id, campaign_id, lower(regexp_replace(op, '^\s+|\s+$', '', 'g')) AS op, target_cents, funded_at
  FROM campaign_updates),
v AS (SELECT * FROM u WHERE op IN ('update', 'delete') AND campaign_id IN (SELECT campaign_id FROM campaigns)),
l AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY change_id DESC) = 1)
SELECT c.campaign_id,
       CASE WHEN l.op = 'update' THEN l.target_cents ELSE c.target_cents END AS target_cents,
       c.posted_at,
       CASE WHEN l.op = 'update' THEN l.funded_at ELSE c.funded_at END AS funded_at
FROM campaigns c LEFT JOIN l USING (campaign_id)
WHERE l.op IS NULL OR l.op <> 'delete'
