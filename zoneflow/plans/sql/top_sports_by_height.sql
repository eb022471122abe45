-- Per sex, the ten sports with the tallest competitors on average.
WITH b AS (SELECT athlete_id, sex, country_noc, CASE WHEN regexp_matches(height, '^\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[Nn][Aa][Nn]|[Ii][Nn][Ff](?:[Ii][Nn][Ii][Tt][Yy])?)\s*$') THEN TRY_CAST(trim(height, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) END AS h, CASE WHEN regexp_matches(weight, '^\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[Nn][Aa][Nn]|[Ii][Nn][Ff](?:[Ii][Nn][Ii][Tt][Yy])?)\s*$') THEN TRY_CAST(trim(weight, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) END AS w FROM athlete_bio),
u AS (SELECT * FROM b WHERE h IS NOT NULL AND w IS NOT NULL AND (NOT isnan(h) AND NOT isinf(h))),
m AS (SELECT u.sex, r.sport, avg(u.h) AS avg_height FROM event_results r JOIN u ON r.athlete_id = u.athlete_id GROUP BY u.sex, r.sport),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY sex ORDER BY avg_height DESC, sport COLLATE "binary" ASC) AS INTEGER) AS rank FROM m)
SELECT sex, rank, sport, avg_height FROM k WHERE rank <= 10
