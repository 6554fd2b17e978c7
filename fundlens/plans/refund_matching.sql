-- Each refund with the oldest earlier gift of the same donor, campaign and amount that is still free.
WITH RECURSIVE d AS (
  SELECT DISTINCT ON (donation_id) * FROM donations ORDER BY donation_id, recorded_at),
r AS (
  SELECT *, row_number() OVER (ORDER BY donated_at, donation_id) AS turn FROM d WHERE amount_cents < 0),
taken AS (
  SELECT 0::BIGINT AS turn, []::BIGINT[] AS gone, NULL::BIGINT AS gift_id
  UNION ALL
  SELECT r.turn, CASE WHEN g.id IS NULL THEN t.gone ELSE list_append(t.gone, g.id) END, g.id
  FROM taken t JOIN r ON r.turn = t.turn + 1
  LEFT JOIN LATERAL (
    SELECT arg_min(d.donation_id, (d.donated_at, d.donation_id)) AS id FROM d
    WHERE d.donor_id IS NOT DISTINCT FROM r.donor_id AND d.campaign_id = r.campaign_id
      AND d.amount_cents = -r.amount_cents AND d.donated_at < r.donated_at
      AND NOT list_contains(t.gone, d.donation_id)) g ON true)
SELECT r.donation_id, r.campaign_id, r.amount_cents, taken.gift_id IS NOT NULL AS is_matched, taken.gift_id
FROM r JOIN taken USING (turn)
