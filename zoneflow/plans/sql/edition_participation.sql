-- Results, athletes, events and medals per edition and competing country.
SELECT edition_id, upper(trim(country_noc)) AS country_noc, count(*) AS results,
       count(DISTINCT athlete_id) AS athletes, count(DISTINCT result_id) AS events,
       count(CASE WHEN lower(trim(medal)) IN ('gold', 'silver', 'bronze') THEN lower(trim(medal)) END) AS medals
FROM event_results GROUP BY ALL
