-- Results paired with every biography row of the same athlete, both ids kept.
SELECT r.result_id, r.athlete_id, b.athlete_id AS bio_athlete_id, r.sport, r.medal, r.country_noc,
       b.country_noc AS bio_country_noc, b.sex, b.height, b.weight
FROM event_results r JOIN athlete_bio b ON r.athlete_id = b.athlete_id
