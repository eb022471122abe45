-- Biographies of equal name and country code for results whose athlete id has none.
WITH people AS (
    SELECT DISTINCT trim(regexp_replace(lower(name), '\s+', ' ', 'g')) AS name, upper(trim(country_noc)) AS code, athlete_id
    FROM athlete_bio
),
orphans AS (
    SELECT athlete_id, trim(regexp_replace(lower(athlete), '\s+', ' ', 'g')) AS name, upper(trim(country_noc)) AS country_noc, count(*) AS results
    FROM event_results r
    WHERE athlete_id IS NULL OR NOT EXISTS (SELECT 1 FROM athlete_bio b WHERE b.athlete_id = r.athlete_id)
    GROUP BY ALL
)
SELECT o.athlete_id, o.name, o.country_noc, any_value(o.results) AS results, count(p.athlete_id) AS candidates,
       CASE WHEN count(p.athlete_id) = 1 THEN min(p.athlete_id) END AS matched_id
FROM orphans o LEFT JOIN people p ON p.name = o.name AND p.code = o.country_noc AND o.name <> '' AND o.country_noc <> ''
GROUP BY o.athlete_id, o.name, o.country_noc
