-- First and last edition, editions and results per athlete.
SELECT athlete_id, min(edition_id) AS first_edition_id, max(edition_id) AS last_edition_id,
       count(DISTINCT edition_id) AS editions, count(*) AS results
FROM event_results WHERE athlete_id IS NOT NULL GROUP BY athlete_id
