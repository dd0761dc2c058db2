-- Nearest fixed segment centre per customer.
WITH rfm AS (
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
),
b AS (SELECT min(Monetary) AS lo_m, max(Monetary) AS hi_m, min(Frequency) AS lo_f, max(Frequency) AS hi_f,
             min(Recency) AS lo_r, max(Recency) AS hi_r FROM rfm),
scaled AS (
    SELECT rfm.*,
           CASE WHEN hi_m = lo_m THEN 0.0 ELSE (Monetary - lo_m) / (hi_m - lo_m) END AS Monetary_scaled,
           CASE WHEN hi_f = lo_f THEN 0.0 ELSE (Frequency - lo_f)::DOUBLE / (hi_f - lo_f) END AS Frequency_scaled,
           CASE WHEN hi_r = lo_r THEN 0.0 ELSE (Recency - lo_r)::DOUBLE / (hi_r - lo_r) END AS Recency_scaled
    FROM rfm, b
),
dist AS (
    SELECT scaled.*,
           power(Monetary_scaled - 0.00, 2) + power(Frequency_scaled - 0.00, 2) + power(Recency_scaled - 0.05, 2) AS d0,
           power(Monetary_scaled - 0.00, 2) + power(Frequency_scaled - 0.00, 2) + power(Recency_scaled - 0.60, 2) AS d1,
           power(Monetary_scaled - 0.40, 2) + power(Frequency_scaled - 0.40, 2) + power(Recency_scaled - 0.10, 2) AS d2
    FROM scaled
),
assigned AS (
    SELECT dist.*,
           CAST(CASE WHEN d0 <= d1 AND d0 <= d2 THEN 0 WHEN d1 <= d2 THEN 1 ELSE 2 END AS INTEGER) AS Cluster,
           CASE WHEN d0 <= d1 AND d0 <= d2 THEN d0 WHEN d1 <= d2 THEN d1 ELSE d2 END AS distance_sq
    FROM dist
),
profile AS (
    SELECT Cluster, count(*) AS n_customers, avg(Monetary) AS Monetary_mean,
           avg(Frequency) AS Frequency_mean, avg(Recency) AS Recency_mean
    FROM assigned GROUP BY Cluster
),
risk AS (SELECT Cluster, -Monetary_mean - Frequency_mean + Recency_mean AS RiskScore FROM profile),
riskiest AS (SELECT Cluster, RiskScore FROM risk ORDER BY RiskScore DESC, Cluster LIMIT 1)
SELECT CustomerId, Cluster, distance_sq FROM assigned
