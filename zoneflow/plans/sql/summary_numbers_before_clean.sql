-- The gold summary with height and weight read as numbers before cleaning.
WITH r AS (SELECT DISTINCT regexp_replace(coalesce(edition, 'None'), '[^a-zA-Z0-9,.\\"'']', '', 'g') AS edition, edition_id, regexp_replace(coalesce(country_noc, 'None'), '[^a-zA-Z0-9,.\\"'']', '', 'g') AS country_noc, regexp_replace(coalesce(sport, 'None'), '[^a-zA-Z0-9,.\\"'']', '', 'g') AS sport, regexp_replace(coalesce(event, 'None'), '[^a-zA-Z0-9,.\\"'']', '', 'g') AS event, result_id, regexp_replace(coalesce(athlete, 'None'), '[^a-zA-Z0-9,.\\"'']', '', 'g') AS athlete, athlete_id, regexp_replace(coalesce(pos, 'None'), '[^a-zA-Z0-9,.\\"'']', '', 'g') AS pos, regexp_replace(coalesce(medal, 'None'), '[^a-zA-Z0-9,.\\"'']', '', 'g') AS medal, regexp_replace(coalesce(isTeamSport, 'None'), '[^a-zA-Z0-9,.\\"'']', '', 'g') AS isTeamSport FROM event_results),
b0 AS (SELECT DISTINCT athlete_id, regexp_replace(coalesce(name, 'None'), '[^a-zA-Z0-9,.\\"'']', '', 'g') AS name, regexp_replace(coalesce(sex, 'None'), '[^a-zA-Z0-9,.\\"'']', '', 'g') AS sex, regexp_replace(coalesce(born, 'None'), '[^a-zA-Z0-9,.\\"'']', '', 'g') AS born, CASE WHEN regexp_matches(height, '^\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[Nn][Aa][Nn]|[Ii][Nn][Ff](?:[Ii][Nn][Ii][Tt][Yy])?)\s*$') THEN TRY_CAST(trim(height, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) END AS height, CASE WHEN regexp_matches(weight, '^\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[Nn][Aa][Nn]|[Ii][Nn][Ff](?:[Ii][Nn][Ii][Tt][Yy])?)\s*$') THEN TRY_CAST(trim(weight, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) END AS weight, regexp_replace(coalesce(country, 'None'), '[^a-zA-Z0-9,.\\"'']', '', 'g') AS country, regexp_replace(coalesce(country_noc, 'None'), '[^a-zA-Z0-9,.\\"'']', '', 'g') AS country_noc, regexp_replace(coalesce(description, 'None'), '[^a-zA-Z0-9,.\\"'']', '', 'g') AS description, regexp_replace(coalesce(special_notes, 'None'), '[^a-zA-Z0-9,.\\"'']', '', 'g') AS special_notes FROM athlete_bio),
b AS (SELECT b.athlete_id, b.sex, b.country_noc, b.height AS h, b.weight AS w FROM b0 b)
SELECT r.sport, r.medal, b.sex, b.country_noc, avg(b.h) AS avg_height, avg(b.w) AS avg_weight
FROM r JOIN b ON r.athlete_id = b.athlete_id
GROUP BY r.sport, r.medal, b.sex, b.country_noc
