-- Latest start time over all rows, as a UTC timestamp.
SELECT max(CAST(CASE WHEN regexp_matches(TransactionStartTime, '(Z|[+-][0-9]{2}:[0-9]{2})$')
                     THEN TransactionStartTime ELSE TransactionStartTime || 'Z' END AS TIMESTAMPTZ))
           AT TIME ZONE 'UTC' AS reference_date
FROM transactions
