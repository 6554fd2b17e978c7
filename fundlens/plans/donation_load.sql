-- One row per donation: the earliest recorded copy among rows with every required field.
SELECT donation_id, donor_id, campaign_id, amount_cents, tip_cents, donated_at, recorded_at
FROM donations
WHERE donation_id IS NOT NULL AND campaign_id IS NOT NULL AND amount_cents IS NOT NULL AND donated_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY donation_id ORDER BY recorded_at) = 1
