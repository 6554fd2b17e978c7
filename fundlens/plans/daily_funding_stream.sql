-- Day-grain funding curve over distinct donations: per campaign and calendar day, with the running total.
WITH dd AS (SELECT * FROM donations QUALIFY row_number() OVER (PARTITION BY donation_id ORDER BY recorded_at) = 1),
d AS (SELECT campaign_id, donated_at::DATE AS day, count(*)::BIGINT AS n_donations, sum(amount_cents)::BIGINT AS amount_cents
      FROM dd GROUP BY campaign_id, donated_at::DATE)
SELECT campaign_id, day, n_donations, amount_cents,
       (sum(amount_cents) OVER (PARTITION BY campaign_id ORDER BY day))::BIGINT AS cum_cents
FROM d
