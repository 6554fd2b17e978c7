-- One summary row per campaign, with or without gifts.
WITH g AS (
  SELECT campaign_id, count(*)::BIGINT AS n_donations, sum(amount_cents)::BIGINT AS raised_cents,
         min(amount_cents) AS min_gift_cents, min(donated_at) AS first_gift_at, max(donated_at) AS last_gift_at
  FROM donations GROUP BY campaign_id)
SELECT c.campaign_id, c.target_cents, c.posted_at, c.funded_at, coalesce(g.n_donations, 0)::BIGINT AS n_donations,
       g.raised_cents, g.min_gift_cents, g.first_gift_at, g.last_gift_at,
       (epoch_us(g.first_gift_at) - epoch_us(c.posted_at)) / 3.6e9 AS hours_to_first,
       (epoch_us(g.last_gift_at) - epoch_us(c.posted_at)) / 3.6e9 AS hours_to_last,
       (epoch_us(g.last_gift_at) - epoch_us(g.first_gift_at)) / 3.6e9 AS span_hours,
       CASE WHEN c.target_cents = 0 THEN NULL ELSE abs(g.raised_cents - c.target_cents)::DOUBLE / c.target_cents END AS gap
FROM campaigns c LEFT JOIN g USING (campaign_id)
