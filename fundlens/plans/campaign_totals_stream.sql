-- Live per-campaign totals over distinct donations (first arrival of each donation_id).
WITH dd AS (SELECT * FROM donations QUALIFY row_number() OVER (PARTITION BY donation_id ORDER BY recorded_at) = 1)
SELECT campaign_id, count(*)::BIGINT AS n_donations, sum(amount_cents)::BIGINT AS raised_cents,
       sum(tip_cents)::BIGINT AS tip_cents, max(donated_at) AS last_donated_at
FROM dd GROUP BY campaign_id
