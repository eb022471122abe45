-- Gold, silver and bronze per athlete, each distinct result once.
WITH m AS (SELECT DISTINCT athlete_id, result_id, CASE WHEN lower(trim(medal)) IN ('gold', 'silver', 'bronze') THEN lower(trim(medal)) END AS kind FROM event_results WHERE athlete_id IS NOT NULL)
SELECT athlete_id,
       count(*) FILTER (WHERE kind = 'gold') AS gold,
       count(*) FILTER (WHERE kind = 'silver') AS silver,
       count(*) FILTER (WHERE kind = 'bronze') AS bronze,
       count(*) FILTER (WHERE kind IS NOT NULL) AS total
FROM m WHERE kind IS NOT NULL GROUP BY athlete_id
