-- Results paired with every biography row of the same athlete, one id column.
SELECT r.edition, r.edition_id, r.country_noc, r.sport, r.event, r.result_id, r.athlete, r.athlete_id, r.pos, r.medal, r.isTeamSport, b.name, b.sex, b.born, b.height, b.weight, b.country,
       b.country_noc AS bio_country_noc, b.description, b.special_notes
FROM event_results r JOIN athlete_bio b ON r.athlete_id = b.athlete_id
