-- The results-country summary at four levels of detail.
WITH b AS (SELECT athlete_id, sex, country_noc, CASE WHEN regexp_matches(height, '^\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[Nn][Aa][Nn]|[Ii][Nn][Ff](?:[Ii][Nn][Ii][Tt][Yy])?)\s*$') THEN TRY_CAST(trim(height, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) END AS h, CASE WHEN regexp_matches(weight, '^\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[Nn][Aa][Nn]|[Ii][Nn][Ff](?:[Ii][Nn][Ii][Tt][Yy])?)\s*$') THEN TRY_CAST(trim(weight, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) END AS w FROM athlete_bio),
u AS (SELECT * FROM b WHERE h IS NOT NULL AND w IS NOT NULL),
p AS (SELECT r.sport, r.medal, u.sex, r.country_noc, u.h, u.w FROM event_results r JOIN u ON r.athlete_id = u.athlete_id)
SELECT 4 AS level, sport, medal, sex, country_noc, count(*) AS pairs, avg(h) AS avg_height, avg(w) AS avg_weight
FROM p GROUP BY sport, medal, sex, country_noc
UNION ALL
SELECT 3, sport, medal, sex, NULL, count(*), avg(h), avg(w) FROM p GROUP BY sport, medal, sex
UNION ALL
SELECT 1, sport, NULL, NULL, NULL, count(*), avg(h), avg(w) FROM p GROUP BY sport
UNION ALL
SELECT 0, NULL, NULL, NULL, NULL, count(*), avg(h), avg(w) FROM p
