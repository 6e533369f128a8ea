-- uses: envelope_checks
-- One verdict per envelope row.
SELECT event_id, timezone('UTC', collector_tstamp) AS collector_tstamp, reason IS NULL AS is_valid, reason FROM envelope_checks
