-- The gold summary with null kept as null by the cleaning.
WITH r AS (SELECT DISTINCT nullif(regexp_replace(edition, '[^a-zA-Z0-9,.\\"'']', '', 'g'), '') AS edition, edition_id, nullif(regexp_replace(country_noc, '[^a-zA-Z0-9,.\\"'']', '', 'g'), '') AS country_noc, nullif(regexp_replace(sport, '[^a-zA-Z0-9,.\\"'']', '', 'g'), '') AS sport, nullif(regexp_replace(event, '[^a-zA-Z0-9,.\\"'']', '', 'g'), '') AS event, result_id, nullif(regexp_replace(athlete, '[^a-zA-Z0-9,.\\"'']', '', 'g'), '') AS athlete, athlete_id, nullif(regexp_replace(pos, '[^a-zA-Z0-9,.\\"'']', '', 'g'), '') AS pos, nullif(regexp_replace(medal, '[^a-zA-Z0-9,.\\"'']', '', 'g'), '') AS medal, nullif(regexp_replace(isTeamSport, '[^a-zA-Z0-9,.\\"'']', '', 'g'), '') AS isTeamSport FROM event_results),
b0 AS (SELECT DISTINCT athlete_id, nullif(regexp_replace(name, '[^a-zA-Z0-9,.\\"'']', '', 'g'), '') AS name, nullif(regexp_replace(sex, '[^a-zA-Z0-9,.\\"'']', '', 'g'), '') AS sex, nullif(regexp_replace(born, '[^a-zA-Z0-9,.\\"'']', '', 'g'), '') AS born, nullif(regexp_replace(height, '[^a-zA-Z0-9,.\\"'']', '', 'g'), '') AS height, nullif(regexp_replace(weight, '[^a-zA-Z0-9,.\\"'']', '', 'g'), '') AS weight, nullif(regexp_replace(country, '[^a-zA-Z0-9,.\\"'']', '', 'g'), '') AS country, nullif(regexp_replace(country_noc, '[^a-zA-Z0-9,.\\"'']', '', 'g'), '') AS country_noc, nullif(regexp_replace(description, '[^a-zA-Z0-9,.\\"'']', '', 'g'), '') AS description, nullif(regexp_replace(special_notes, '[^a-zA-Z0-9,.\\"'']', '', 'g'), '') AS special_notes FROM athlete_bio),
b AS (SELECT b.athlete_id, b.sex, b.country_noc, CASE WHEN regexp_matches(b.height, '^\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[Nn][Aa][Nn]|[Ii][Nn][Ff](?:[Ii][Nn][Ii][Tt][Yy])?)\s*$') THEN TRY_CAST(trim(b.height, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) END AS h, CASE WHEN regexp_matches(b.weight, '^\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[Nn][Aa][Nn]|[Ii][Nn][Ff](?:[Ii][Nn][Ii][Tt][Yy])?)\s*$') THEN TRY_CAST(trim(b.weight, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) END AS w FROM b0 b)
SELECT r.sport, r.medal, b.sex, b.country_noc, avg(b.h) AS avg_height, avg(b.w) AS avg_weight
FROM r JOIN b ON r.athlete_id = b.athlete_id
GROUP BY r.sport, r.medal, b.sex, b.country_noc
