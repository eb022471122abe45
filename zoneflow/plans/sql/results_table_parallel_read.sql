-- Every result with the team flag parsed to a boolean.
SELECT edition, edition_id, country_noc, sport, event, result_id, athlete, athlete_id, pos, medal, CASE lower(trim(isTeamSport)) WHEN 'true' THEN true WHEN 'false' THEN false END AS isTeamSport FROM event_results
