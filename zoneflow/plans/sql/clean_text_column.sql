-- The event name beside its cleaned form.
SELECT result_id, event, regexp_replace(coalesce(event, 'None'), '[^a-zA-Z0-9,.\\"'']', '', 'g') AS event_clean FROM event_results
