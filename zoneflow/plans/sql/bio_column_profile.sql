-- Nulls, empty, distinct and numeric values of every biography column.
SELECT 'athlete_id' AS column, count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(v, '^\s*$')) AS empty, count(DISTINCT v) AS distinct, count(CASE WHEN regexp_matches(v, '^\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[Nn][Aa][Nn]|[Ii][Nn][Ff](?:[Ii][Nn][Ii][Tt][Yy])?)\s*$') THEN TRY_CAST(trim(v, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) END) AS numeric FROM (SELECT CAST(athlete_id AS VARCHAR) AS v FROM athlete_bio)
UNION ALL
SELECT 'name' AS column, count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(v, '^\s*$')) AS empty, count(DISTINCT v) AS distinct, count(CASE WHEN regexp_matches(v, '^\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[Nn][Aa][Nn]|[Ii][Nn][Ff](?:[Ii][Nn][Ii][Tt][Yy])?)\s*$') THEN TRY_CAST(trim(v, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) END) AS numeric FROM (SELECT CAST(name AS VARCHAR) AS v FROM athlete_bio)
UNION ALL
SELECT 'sex' AS column, count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(v, '^\s*$')) AS empty, count(DISTINCT v) AS distinct, count(CASE WHEN regexp_matches(v, '^\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[Nn][Aa][Nn]|[Ii][Nn][Ff](?:[Ii][Nn][Ii][Tt][Yy])?)\s*$') THEN TRY_CAST(trim(v, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) END) AS numeric FROM (SELECT CAST(sex AS VARCHAR) AS v FROM athlete_bio)
UNION ALL
SELECT 'born' AS column, count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(v, '^\s*$')) AS empty, count(DISTINCT v) AS distinct, count(CASE WHEN regexp_matches(v, '^\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[Nn][Aa][Nn]|[Ii][Nn][Ff](?:[Ii][Nn][Ii][Tt][Yy])?)\s*$') THEN TRY_CAST(trim(v, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) END) AS numeric FROM (SELECT CAST(born AS VARCHAR) AS v FROM athlete_bio)
UNION ALL
SELECT 'height' AS column, count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(v, '^\s*$')) AS empty, count(DISTINCT v) AS distinct, count(CASE WHEN regexp_matches(v, '^\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[Nn][Aa][Nn]|[Ii][Nn][Ff](?:[Ii][Nn][Ii][Tt][Yy])?)\s*$') THEN TRY_CAST(trim(v, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) END) AS numeric FROM (SELECT CAST(height AS VARCHAR) AS v FROM athlete_bio)
UNION ALL
SELECT 'weight' AS column, count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(v, '^\s*$')) AS empty, count(DISTINCT v) AS distinct, count(CASE WHEN regexp_matches(v, '^\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[Nn][Aa][Nn]|[Ii][Nn][Ff](?:[Ii][Nn][Ii][Tt][Yy])?)\s*$') THEN TRY_CAST(trim(v, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) END) AS numeric FROM (SELECT CAST(weight AS VARCHAR) AS v FROM athlete_bio)
UNION ALL
SELECT 'country' AS column, count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(v, '^\s*$')) AS empty, count(DISTINCT v) AS distinct, count(CASE WHEN regexp_matches(v, '^\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[Nn][Aa][Nn]|[Ii][Nn][Ff](?:[Ii][Nn][Ii][Tt][Yy])?)\s*$') THEN TRY_CAST(trim(v, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) END) AS numeric FROM (SELECT CAST(country AS VARCHAR) AS v FROM athlete_bio)
UNION ALL
SELECT 'country_noc' AS column, count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(v, '^\s*$')) AS empty, count(DISTINCT v) AS distinct, count(CASE WHEN regexp_matches(v, '^\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[Nn][Aa][Nn]|[Ii][Nn][Ff](?:[Ii][Nn][Ii][Tt][Yy])?)\s*$') THEN TRY_CAST(trim(v, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) END) AS numeric FROM (SELECT CAST(country_noc AS VARCHAR) AS v FROM athlete_bio)
UNION ALL
SELECT 'description' AS column, count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(v, '^\s*$')) AS empty, count(DISTINCT v) AS distinct, count(CASE WHEN regexp_matches(v, '^\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[Nn][Aa][Nn]|[Ii][Nn][Ff](?:[Ii][Nn][Ii][Tt][Yy])?)\s*$') THEN TRY_CAST(trim(v, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) END) AS numeric FROM (SELECT CAST(description AS VARCHAR) AS v FROM athlete_bio)
UNION ALL
SELECT 'special_notes' AS column, count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS nulls, count(*) FILTER (WHERE regexp_matches(v, '^\s*$')) AS empty, count(DISTINCT v) AS distinct, count(CASE WHEN regexp_matches(v, '^\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[Nn][Aa][Nn]|[Ii][Nn][Ff](?:[Ii][Nn][Ii][Tt][Yy])?)\s*$') THEN TRY_CAST(trim(v, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) END) AS numeric FROM (SELECT CAST(special_notes AS VARCHAR) AS v FROM athlete_bio)
