-- Results whose athlete id is null or has no biography.
SELECT athlete_id, count(*) AS results, count(DISTINCT athlete) AS names
FROM event_results r
WHERE athlete_id IS NULL OR NOT EXISTS (SELECT 1 FROM athlete_bio b WHERE b.athlete_id = r.athlete_id)
GROUP BY athlete_id
