-- Mean height and weight per sport, medal, sex and result country over usable biographies.
WITH b AS (SELECT athlete_id, sex, country_noc, CASE WHEN regexp_matches(height, '^\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[Nn][Aa][Nn]|[Ii][Nn][Ff](?:[Ii][Nn][Ii][Tt][Yy])?)\s*$') THEN TRY_CAST(trim(height, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) END AS h, CASE WHEN regexp_matches(weight, '^\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[Nn][Aa][Nn]|[Ii][Nn][Ff](?:[Ii][Nn][Ii][Tt][Yy])?)\s*$') THEN TRY_CAST(trim(weight, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) END AS w FROM athlete_bio),
u AS (SELECT * FROM b WHERE h IS NOT NULL AND w IS NOT NULL)
SELECT r.sport, r.medal, u.sex, r.country_noc, avg(u.h) AS avg_height, avg(u.w) AS avg_weight
FROM event_results r JOIN u ON r.athlete_id = u.athlete_id
GROUP BY r.sport, r.medal, u.sex, r.country_noc
