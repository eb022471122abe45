-- Every biography row; empty text reads back as null.
SELECT athlete_id, nullif(name, '') AS name, nullif(sex, '') AS sex, nullif(born, '') AS born, nullif(height, '') AS height, nullif(weight, '') AS weight, nullif(country, '') AS country, nullif(country_noc, '') AS country_noc, nullif(description, '') AS description, nullif(special_notes, '') AS special_notes FROM athlete_bio
