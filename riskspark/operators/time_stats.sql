-- Hour, day and month statistics per customer, read in UTC.
WITH t AS (
    SELECT CustomerId,
           CAST(CASE WHEN regexp_matches(TransactionStartTime, '(Z|[+-][0-9]{2}:[0-9]{2})$')
                     THEN TransactionStartTime ELSE TransactionStartTime || 'Z' END AS TIMESTAMPTZ)
               AT TIME ZONE 'UTC' AS ts
    FROM transactions
    WHERE CustomerId IS NOT NULL
)
SELECT CustomerId,
       avg(hour(ts)) AS Hour_mean,
       stddev_samp(hour(ts)) AS Hour_std,
       avg(day(ts)) AS Day_mean,
       avg(month(ts)) AS Month_mean
FROM t
GROUP BY CustomerId
