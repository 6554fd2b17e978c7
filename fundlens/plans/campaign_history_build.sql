-- Every version of each campaign's target and funded mark, with the time it held.
WITH u AS (
  SELECT DISTINCT ON (change_id) change_id, campaign_id, lower(trim(op)) AS op, target_cents, funded_at, updated_at
  FROM campaign_updates WHERE lower(trim(op)) IN ('update', 'delete')),
v AS (
  SELECT campaign_id, NULL::BIGINT AS change_id, target_cents, funded_at, false AS is_deleted, posted_at AS at_time FROM campaigns
  UNION ALL
  SELECT campaign_id, change_id, CASE WHEN op = 'update' THEN target_cents END, CASE WHEN op = 'update' THEN funded_at END,
         op = 'delete', updated_at
  FROM u WHERE campaign_id IN (SELECT campaign_id FROM campaigns)),
w AS (
  SELECT *, (row_number() OVER o - 1)::INT AS version, max(at_time) OVER o AS valid_from
  FROM v WINDOW o AS (PARTITION BY campaign_id ORDER BY change_id NULLS FIRST))
SELECT campaign_id, version, target_cents, funded_at, is_deleted, valid_from,
       lead(valid_from) OVER (PARTITION BY campaign_id ORDER BY version) AS valid_to
FROM w
