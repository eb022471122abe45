-- Result and biography country pairs that differ after normalizing.
WITH p AS (SELECT upper(trim(r.country_noc)) AS result_country, upper(trim(b.country_noc)) AS bio_country, r.athlete_id
           FROM event_results r JOIN athlete_bio b ON r.athlete_id = b.athlete_id)
SELECT result_country, bio_country, count(*) AS pairs, count(DISTINCT athlete_id) AS athletes
FROM p WHERE result_country IS DISTINCT FROM bio_country
GROUP BY result_country, bio_country
