-- Funded windows ranked by smallest gift share, largest first, NULLs first.
WITH g AS (
  SELECT campaign_id, min(amount_cents) AS min_gift_cents, min(donated_at) AS first_gift_at FROM donations GROUP BY campaign_id),
fw AS (
  SELECT c.campaign_id, c.posted_at, g.first_gift_at, c.funded_at,
         CASE WHEN c.target_cents = 0 THEN NULL ELSE g.min_gift_cents::DOUBLE / c.target_cents END AS smallest_gift_pct,
         c.target_cents
  FROM campaigns c JOIN g USING (campaign_id)
  WHERE c.posted_at < g.first_gift_at AND c.funded_at IS NOT NULL)
SELECT row_number() OVER (ORDER BY smallest_gift_pct DESC NULLS FIRST, campaign_id)::BIGINT AS position,
       campaign_id, posted_at, first_gift_at, funded_at, smallest_gift_pct
FROM fw
