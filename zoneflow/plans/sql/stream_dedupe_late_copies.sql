-- Messages of equal value without a gap of more than an hour between them, as one row each.
WITH ordered AS (
    SELECT *, lag(timestamp) OVER w AS before
    FROM result_messages
    WINDOW w AS (PARTITION BY topic, value ORDER BY timestamp, partition, "offset")
),
numbered AS (
    SELECT *, sum(CASE WHEN before IS NULL OR timestamp - before > INTERVAL 1 HOUR THEN 1 ELSE 0 END)
        OVER (PARTITION BY topic, value ORDER BY timestamp, partition, "offset" ROWS UNBOUNDED PRECEDING) AS delivery
    FROM ordered
)
SELECT topic, first(partition ORDER BY timestamp, partition, "offset") AS partition,
       first("offset" ORDER BY timestamp, partition, "offset") AS "offset", min(timestamp) AS timestamp,
       decode(value) AS value, max(timestamp) AS last_timestamp, count(*) AS copies
FROM numbered
GROUP BY topic, value, delivery
