-- Distinct cleaned result rows; text cleaned to empty reads back as null.
SELECT DISTINCT nullif(regexp_replace(coalesce(edition, 'None'), '[^a-zA-Z0-9,.\\"'']', '', 'g'), '') AS edition, edition_id, nullif(regexp_replace(coalesce(country_noc, 'None'), '[^a-zA-Z0-9,.\\"'']', '', 'g'), '') AS country_noc, nullif(regexp_replace(coalesce(sport, 'None'), '[^a-zA-Z0-9,.\\"'']', '', 'g'), '') AS sport, nullif(regexp_replace(coalesce(event, 'None'), '[^a-zA-Z0-9,.\\"'']', '', 'g'), '') AS event, result_id, nullif(regexp_replace(coalesce(athlete, 'None'), '[^a-zA-Z0-9,.\\"'']', '', 'g'), '') AS athlete, athlete_id, nullif(regexp_replace(coalesce(pos, 'None'), '[^a-zA-Z0-9,.\\"'']', '', 'g'), '') AS pos, nullif(regexp_replace(coalesce(medal, 'None'), '[^a-zA-Z0-9,.\\"'']', '', 'g'), '') AS medal, nullif(regexp_replace(coalesce(isTeamSport, 'None'), '[^a-zA-Z0-9,.\\"'']', '', 'g'), '') AS isTeamSport FROM event_results
