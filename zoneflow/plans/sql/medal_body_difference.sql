-- Welch's t of height and weight between medallists and other competitors, per sport and sex.
WITH bios AS (
    SELECT athlete_id, sex, TRY_CAST(trim(height) AS DOUBLE) AS h, TRY_CAST(trim(weight) AS DOUBLE) AS w
    FROM (SELECT DISTINCT * FROM athlete_bio)
    WHERE isfinite(TRY_CAST(trim(height) AS DOUBLE)) AND isfinite(TRY_CAST(trim(weight) AS DOUBLE))
),
competitors AS (
    SELECT sport, athlete_id, coalesce(bool_or(lower(trim(medal)) IN ('gold', 'silver', 'bronze')), false) AS won
    FROM event_results WHERE athlete_id IS NOT NULL GROUP BY ALL
),
stats AS (
    SELECT sport, sex, count(*) FILTER (won) AS n1, count(*) FILTER (NOT won) AS n2,
        avg(h) FILTER (won) AS h1, avg(h) FILTER (NOT won) AS h2, avg(w) FILTER (won) AS w1, avg(w) FILTER (NOT won) AS w2,
        var_samp(h) FILTER (won) / n1 + var_samp(h) FILTER (NOT won) / n2 AS hv,
        var_samp(w) FILTER (won) / n1 + var_samp(w) FILTER (NOT won) / n2 AS wv
    FROM competitors JOIN bios USING (athlete_id) GROUP BY sport, sex
)
SELECT sport, sex, n1 AS medallists, n2 AS others,
    h1 AS height_medallists, h2 AS height_others, CASE WHEN hv > 1e-18 THEN CASE WHEN abs((h1 - h2) / sqrt(hv)) < 1e-9 THEN 0 ELSE (h1 - h2) / sqrt(hv) END END AS height_t,
    w1 AS weight_medallists, w2 AS weight_others, CASE WHEN wv > 1e-18 THEN CASE WHEN abs((w1 - w2) / sqrt(wv)) < 1e-9 THEN 0 ELSE (w1 - w2) / sqrt(wv) END END AS weight_t
FROM stats
