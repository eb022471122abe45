-- Row counts per table and cleaning stage.
SELECT 'athlete_bio' AS table_name, 'raw' AS stage, count(*) AS n FROM athlete_bio
UNION ALL SELECT 'athlete_bio', 'distinct', count(*) FROM (SELECT DISTINCT athlete_id, regexp_replace(coalesce(name, 'None'), '[^a-zA-Z0-9,.\\"'']', '', 'g') AS name, regexp_replace(coalesce(sex, 'None'), '[^a-zA-Z0-9,.\\"'']', '', 'g') AS sex, regexp_replace(coalesce(born, 'None'), '[^a-zA-Z0-9,.\\"'']', '', 'g') AS born, regexp_replace(coalesce(height, 'None'), '[^a-zA-Z0-9,.\\"'']', '', 'g') AS height, regexp_replace(coalesce(weight, 'None'), '[^a-zA-Z0-9,.\\"'']', '', 'g') AS weight, regexp_replace(coalesce(country, 'None'), '[^a-zA-Z0-9,.\\"'']', '', 'g') AS country, regexp_replace(coalesce(country_noc, 'None'), '[^a-zA-Z0-9,.\\"'']', '', 'g') AS country_noc, regexp_replace(coalesce(description, 'None'), '[^a-zA-Z0-9,.\\"'']', '', 'g') AS description, regexp_replace(coalesce(special_notes, 'None'), '[^a-zA-Z0-9,.\\"'']', '', 'g') AS special_notes FROM athlete_bio)
UNION ALL SELECT 'athlete_bio', 'usable', count(*) FROM athlete_bio WHERE CASE WHEN regexp_matches(height, '^\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[Nn][Aa][Nn]|[Ii][Nn][Ff](?:[Ii][Nn][Ii][Tt][Yy])?)\s*$') THEN TRY_CAST(trim(height, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) END IS NOT NULL AND CASE WHEN regexp_matches(weight, '^\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[Nn][Aa][Nn]|[Ii][Nn][Ff](?:[Ii][Nn][Ii][Tt][Yy])?)\s*$') THEN TRY_CAST(trim(weight, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) END IS NOT NULL
UNION ALL SELECT 'event_results', 'raw', count(*) FROM event_results
UNION ALL SELECT 'event_results', 'distinct', count(*) FROM (SELECT DISTINCT regexp_replace(coalesce(edition, 'None'), '[^a-zA-Z0-9,.\\"'']', '', 'g') AS edition, edition_id, regexp_replace(coalesce(country_noc, 'None'), '[^a-zA-Z0-9,.\\"'']', '', 'g') AS country_noc, regexp_replace(coalesce(sport, 'None'), '[^a-zA-Z0-9,.\\"'']', '', 'g') AS sport, regexp_replace(coalesce(event, 'None'), '[^a-zA-Z0-9,.\\"'']', '', 'g') AS event, result_id, regexp_replace(coalesce(athlete, 'None'), '[^a-zA-Z0-9,.\\"'']', '', 'g') AS athlete, athlete_id, regexp_replace(coalesce(pos, 'None'), '[^a-zA-Z0-9,.\\"'']', '', 'g') AS pos, regexp_replace(coalesce(medal, 'None'), '[^a-zA-Z0-9,.\\"'']', '', 'g') AS medal, regexp_replace(coalesce(isTeamSport, 'None'), '[^a-zA-Z0-9,.\\"'']', '', 'g') AS isTeamSport FROM event_results)
