-- Campaigns whose funded_at disagrees with when distinct gifts reached the target.
WITH dd AS (SELECT * FROM donations QUALIFY row_number() OVER (PARTITION BY donation_id ORDER BY recorded_at) = 1),
r AS (
  SELECT d.campaign_id, d.donated_at, c.target_cents,
         sum(d.amount_cents) OVER (PARTITION BY d.campaign_id ORDER BY d.donated_at) AS cum
  FROM dd d JOIN campaigns c USING (campaign_id) WHERE c.target_cents > 0),
m AS (SELECT campaign_id, min(donated_at) AS reached_at FROM r WHERE cum >= target_cents GROUP BY campaign_id),
a AS (
  SELECT c.campaign_id, c.funded_at, m.reached_at,
         CASE WHEN c.funded_at IS NULL AND m.reached_at IS NOT NULL THEN 'not_marked'
              WHEN c.funded_at IS NOT NULL AND m.reached_at IS NULL THEN 'marked_unreached'
              WHEN c.funded_at <> m.reached_at THEN 'time_differs' END AS status
  FROM campaigns c LEFT JOIN m USING (campaign_id) WHERE c.target_cents > 0)
SELECT * FROM a WHERE status IS NOT NULL
