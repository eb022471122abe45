-- Messages per hour of broker time, late when over two hours behind the newest earlier offset of the partition.
WITH m AS (SELECT timestamp,
                  max(timestamp) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
           FROM result_messages)
SELECT date_trunc('hour', timestamp) AS hour,
       CASE WHEN timestamp < newest - INTERVAL 2 HOURS THEN 'late' ELSE 'counted' END AS status,
       count(*) AS n
FROM m GROUP BY ALL
