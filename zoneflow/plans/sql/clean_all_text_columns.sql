-- Every text column of the results cleaned.
SELECT regexp_replace(coalesce(edition, 'None'), '[^a-zA-Z0-9,.\\"'']', '', 'g') AS edition, edition_id, regexp_replace(coalesce(country_noc, 'None'), '[^a-zA-Z0-9,.\\"'']', '', 'g') AS country_noc, regexp_replace(coalesce(sport, 'None'), '[^a-zA-Z0-9,.\\"'']', '', 'g') AS sport, regexp_replace(coalesce(event, 'None'), '[^a-zA-Z0-9,.\\"'']', '', 'g') AS event, result_id, regexp_replace(coalesce(athlete, 'None'), '[^a-zA-Z0-9,.\\"'']', '', 'g') AS athlete, athlete_id, regexp_replace(coalesce(pos, 'None'), '[^a-zA-Z0-9,.\\"'']', '', 'g') AS pos, regexp_replace(coalesce(medal, 'None'), '[^a-zA-Z0-9,.\\"'']', '', 'g') AS medal, regexp_replace(coalesce(isTeamSport, 'None'), '[^a-zA-Z0-9,.\\"'']', '', 'g') AS isTeamSport FROM event_results
