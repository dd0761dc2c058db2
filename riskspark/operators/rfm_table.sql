-- Recency, frequency and monetary value per customer, for DuckDB over the input tables.
WITH t AS (
    SELECT CustomerId,
           CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS Amount,
           CAST(CASE WHEN regexp_matches(TransactionStartTime, '(Z|[+-][0-9]{2}:[0-9]{2})$')
                     THEN TransactionStartTime ELSE TransactionStartTime || 'Z' END AS TIMESTAMPTZ) AS ts
    FROM transactions
),
ref AS (SELECT max(ts) AS r FROM t)
SELECT CustomerId,
       coalesce(sum(Amount), 0.0) AS Monetary,
       count(*) AS Frequency,
       CAST(floor((epoch_us(any_value(ref.r)) - epoch_us(max(ts))) / 86400000000.0) AS BIGINT) AS Recency
FROM t, ref
WHERE CustomerId IS NOT NULL
GROUP BY CustomerId
