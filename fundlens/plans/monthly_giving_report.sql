-- Gifts, donors, new donors and money per month, beside the sum known when the month closed.
WITH d AS (
  SELECT *, date_trunc('month', donated_at)::DATE AS month
  FROM (SELECT DISTINCT ON (donation_id) * FROM donations ORDER BY donation_id, recorded_at)),
f AS (
  SELECT donor_id, min(month) AS month FROM d WHERE amount_cents > 0 AND donor_id IS NOT NULL GROUP BY donor_id),
n AS (
  SELECT month, count(*) AS n_new FROM f GROUP BY month)
SELECT d.month,
       count(*) FILTER (WHERE amount_cents > 0)::BIGINT AS n_gifts,
       count(DISTINCT donor_id) FILTER (WHERE amount_cents > 0)::BIGINT AS n_donors,
       coalesce(any_value(n.n_new), 0)::BIGINT AS n_new_donors,
       sum(amount_cents)::BIGINT AS raised_cents,
       sum(tip_cents)::BIGINT AS tip_cents,
       coalesce(sum(amount_cents) FILTER (WHERE recorded_at < d.month + INTERVAL 1 MONTH), 0)::BIGINT AS known_at_close_cents
FROM d LEFT JOIN n USING (month) GROUP BY d.month
