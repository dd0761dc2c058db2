-- Hour, day of month and month of every transaction's start time, in UTC.
WITH t AS (
    SELECT TransactionId,
           CAST(CASE WHEN regexp_matches(TransactionStartTime, '(Z|[+-][0-9]{2}:[0-9]{2})$')
                     THEN TransactionStartTime ELSE TransactionStartTime || 'Z' END AS TIMESTAMPTZ)
               AT TIME ZONE 'UTC' AS ts
    FROM transactions
)
SELECT TransactionId, CAST(hour(ts) AS INTEGER) AS Hour, CAST(day(ts) AS INTEGER) AS Day,
       CAST(month(ts) AS INTEGER) AS Month
FROM t
