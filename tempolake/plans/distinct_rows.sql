-- Distinct log rows.
SELECT DISTINCT * FROM listen_events
