-- Funded windows live at each window's first gift, itself included; zeros vanish.
WITH g AS (
  SELECT campaign_id, min(amount_cents) AS min_gift_cents, min(donated_at) AS first_gift_at FROM donations GROUP BY campaign_id),
fw AS (
  SELECT c.campaign_id, c.posted_at, g.first_gift_at, c.funded_at,
         CASE WHEN c.target_cents = 0 THEN NULL ELSE g.min_gift_cents::DOUBLE / c.target_cents END AS smallest_gift_pct,
         c.target_cents
  FROM campaigns c JOIN g USING (campaign_id)
  WHERE c.posted_at < g.first_gift_at AND c.funded_at IS NOT NULL)
SELECT a.campaign_id, count(*)::BIGINT AS n_live, a.smallest_gift_pct, a.target_cents
FROM fw a JOIN fw b ON b.posted_at < a.first_gift_at AND a.first_gift_at < b.funded_at
GROUP BY a.campaign_id, a.smallest_gift_pct, a.target_cents
