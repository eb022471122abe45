-- Athletes with more than one distinct biography record, and the columns that differ.
WITH d AS (SELECT *, count(*) AS copies FROM athlete_bio WHERE athlete_id IS NOT NULL GROUP BY ALL)
SELECT athlete_id, sum(copies)::BIGINT AS records, count(*) AS distinct_records,
       list_filter([
        CASE WHEN count(DISTINCT born) + max(CASE WHEN born IS NULL THEN 1 ELSE 0 END) > 1 THEN 'born' END,
        CASE WHEN count(DISTINCT country) + max(CASE WHEN country IS NULL THEN 1 ELSE 0 END) > 1 THEN 'country' END,
        CASE WHEN count(DISTINCT country_noc) + max(CASE WHEN country_noc IS NULL THEN 1 ELSE 0 END) > 1 THEN 'country_noc' END,
        CASE WHEN count(DISTINCT description) + max(CASE WHEN description IS NULL THEN 1 ELSE 0 END) > 1 THEN 'description' END,
        CASE WHEN count(DISTINCT height) + max(CASE WHEN height IS NULL THEN 1 ELSE 0 END) > 1 THEN 'height' END,
        CASE WHEN count(DISTINCT name) + max(CASE WHEN name IS NULL THEN 1 ELSE 0 END) > 1 THEN 'name' END,
        CASE WHEN count(DISTINCT sex) + max(CASE WHEN sex IS NULL THEN 1 ELSE 0 END) > 1 THEN 'sex' END,
        CASE WHEN count(DISTINCT special_notes) + max(CASE WHEN special_notes IS NULL THEN 1 ELSE 0 END) > 1 THEN 'special_notes' END,
        CASE WHEN count(DISTINCT weight) + max(CASE WHEN weight IS NULL THEN 1 ELSE 0 END) > 1 THEN 'weight' END
       ], lambda x: x IS NOT NULL) AS columns_differing
FROM d GROUP BY athlete_id HAVING count(*) >= 2
