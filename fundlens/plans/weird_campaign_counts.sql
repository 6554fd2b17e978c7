-- Campaigns failing each curve-quality check.
WITH g AS (
  SELECT campaign_id, count(*)::BIGINT AS n_donations, sum(amount_cents)::BIGINT AS raised_cents,
         min(amount_cents) AS min_gift_cents, min(donated_at) AS first_gift_at, max(donated_at) AS last_gift_at
  FROM donations GROUP BY campaign_id),
s AS (
  SELECT c.campaign_id, c.target_cents, c.posted_at, c.funded_at, g.n_donations, g.raised_cents, g.min_gift_cents,
         g.first_gift_at, g.last_gift_at,
         (epoch_us(g.first_gift_at) - epoch_us(c.posted_at)) / 3.6e9 AS hours_to_first,
         (epoch_us(g.last_gift_at) - epoch_us(c.posted_at)) / 3.6e9 AS hours_to_last,
         (epoch_us(g.last_gift_at) - epoch_us(g.first_gift_at)) / 3.6e9 AS span_hours,
         CASE WHEN c.target_cents = 0 THEN NULL ELSE abs(g.raised_cents - c.target_cents)::DOUBLE / c.target_cents END AS gap
  FROM campaigns c JOIN g USING (campaign_id))
SELECT count(*)::BIGINT AS n_campaigns,
       count(*) FILTER (WHERE hours_to_first <= 0)::BIGINT AS n_before_posting,
       count(*) FILTER (WHERE gap IS NULL OR gap >= 0.1)::BIGINT AS n_off_target,
       count(*) FILTER (WHERE hours_to_last <= 37.84)::BIGINT AS n_too_fast,
       count(*) FILTER (WHERE hours_to_first <= 0 OR gap IS NULL OR gap >= 0.1 OR hours_to_last <= 37.84)::BIGINT AS n_weird
FROM s
