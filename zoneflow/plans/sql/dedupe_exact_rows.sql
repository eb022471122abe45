-- Distinct result rows.
SELECT DISTINCT * FROM event_results
