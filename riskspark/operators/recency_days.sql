-- Last start time per customer and whole days from it to the reference date.
WITH t AS (
    SELECT CustomerId,
           CAST(CASE WHEN regexp_matches(TransactionStartTime, '(Z|[+-][0-9]{2}:[0-9]{2})$')
                     THEN TransactionStartTime ELSE TransactionStartTime || 'Z' END AS TIMESTAMPTZ) AS tz
    FROM transactions
),
ref AS (SELECT max(tz) AS r FROM t)
SELECT CustomerId,
       max(tz) AT TIME ZONE 'UTC' AS last_time,
       CAST(floor((epoch_us(any_value(ref.r)) - epoch_us(max(tz))) / 86400000000.0) AS BIGINT) AS Recency
FROM t, ref
WHERE CustomerId IS NOT NULL
GROUP BY CustomerId
