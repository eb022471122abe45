-- Medals per edition and country, each event result once.
WITH m AS (SELECT DISTINCT edition_id, upper(trim(country_noc)) AS country_noc, result_id, CASE WHEN lower(trim(medal)) IN ('gold', 'silver', 'bronze') THEN lower(trim(medal)) END AS kind
           FROM event_results WHERE edition_id IS NOT NULL)
SELECT edition_id, country_noc,
       count(*) FILTER (WHERE kind = 'gold') AS gold,
       count(*) FILTER (WHERE kind = 'silver') AS silver,
       count(*) FILTER (WHERE kind = 'bronze') AS bronze,
       count(*) AS total
FROM m WHERE kind IS NOT NULL GROUP BY edition_id, country_noc
