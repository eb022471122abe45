-- Distinct cleaned biography rows; text cleaned to empty reads back as null.
SELECT DISTINCT athlete_id, nullif(regexp_replace(coalesce(name, 'None'), '[^a-zA-Z0-9,.\\"'']', '', 'g'), '') AS name, nullif(regexp_replace(coalesce(sex, 'None'), '[^a-zA-Z0-9,.\\"'']', '', 'g'), '') AS sex, nullif(regexp_replace(coalesce(born, 'None'), '[^a-zA-Z0-9,.\\"'']', '', 'g'), '') AS born, nullif(regexp_replace(coalesce(height, 'None'), '[^a-zA-Z0-9,.\\"'']', '', 'g'), '') AS height, nullif(regexp_replace(coalesce(weight, 'None'), '[^a-zA-Z0-9,.\\"'']', '', 'g'), '') AS weight, nullif(regexp_replace(coalesce(country, 'None'), '[^a-zA-Z0-9,.\\"'']', '', 'g'), '') AS country, nullif(regexp_replace(coalesce(country_noc, 'None'), '[^a-zA-Z0-9,.\\"'']', '', 'g'), '') AS country_noc, nullif(regexp_replace(coalesce(description, 'None'), '[^a-zA-Z0-9,.\\"'']', '', 'g'), '') AS description, nullif(regexp_replace(coalesce(special_notes, 'None'), '[^a-zA-Z0-9,.\\"'']', '', 'g'), '') AS special_notes FROM athlete_bio
