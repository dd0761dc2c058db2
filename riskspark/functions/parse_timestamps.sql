-- Start-time text of every transaction with its UTC instant.
SELECT TransactionId, TransactionStartTime,
       CAST(CASE WHEN regexp_matches(TransactionStartTime, '(Z|[+-][0-9]{2}:[0-9]{2})$')
                 THEN TransactionStartTime ELSE TransactionStartTime || 'Z' END AS TIMESTAMPTZ)
           AT TIME ZONE 'UTC' AS start_time
FROM transactions
