-- Mean body-mass index per sport and sex over result and biography pairs.
WITH b AS (SELECT athlete_id, sex, country_noc, CASE WHEN regexp_matches(height, '^\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[Nn][Aa][Nn]|[Ii][Nn][Ff](?:[Ii][Nn][Ii][Tt][Yy])?)\s*$') THEN TRY_CAST(trim(height, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) END AS h, CASE WHEN regexp_matches(weight, '^\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[Nn][Aa][Nn]|[Ii][Nn][Ff](?:[Ii][Nn][Ii][Tt][Yy])?)\s*$') THEN TRY_CAST(trim(weight, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) END AS w FROM athlete_bio),
u AS (SELECT * FROM b WHERE h IS NOT NULL AND w IS NOT NULL AND (NOT isnan(h) AND NOT isinf(h)) AND (NOT isnan(w) AND NOT isinf(w)) AND h > 0)
SELECT r.sport, u.sex, count(*) AS results, avg(u.w / ((u.h / 100) * (u.h / 100))) AS avg_bmi
FROM event_results r JOIN u ON r.athlete_id = u.athlete_id
GROUP BY r.sport, u.sex
