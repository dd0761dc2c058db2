-- Customers by month, segment of the month before and segment of this month.
WITH t AS (
    SELECT CustomerId,
           CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS Amount,
           CAST(CASE WHEN regexp_matches(TransactionStartTime, '(Z|[+-][0-9]{2}:[0-9]{2})$')
                     THEN TransactionStartTime ELSE TransactionStartTime || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS ts
    FROM transactions
    WHERE CustomerId IS NOT NULL
),
months AS (
    SELECT unnest(generate_series(date_trunc('month', min(ts))::TIMESTAMP, date_trunc('month', max(ts))::TIMESTAMP,
                                  INTERVAL 1 MONTH)) AS month
    FROM t
),
rfm AS (
    SELECT month, CustomerId, coalesce(sum(Amount), 0.0) AS m, count(*) AS f,
           floor((epoch_us(month + INTERVAL 1 MONTH) - epoch_us(max(ts))) / 86400000000.0) AS r
    FROM months JOIN t ON ts < month + INTERVAL 1 MONTH
    GROUP BY month, CustomerId
),
scaled AS (
    SELECT month, CustomerId,
           coalesce((m - min(m) OVER w) / nullif(max(m) OVER w - min(m) OVER w, 0), 0) AS m,
           coalesce((f - min(f) OVER w)::DOUBLE / nullif(max(f) OVER w - min(f) OVER w, 0), 0) AS f,
           coalesce((r - min(r) OVER w) / nullif(max(r) OVER w - min(r) OVER w, 0), 0) AS r
    FROM rfm
    WINDOW w AS (PARTITION BY month)
),
distances AS (
    SELECT month, CustomerId,
           m * m + f * f + power(r - 0.05, 2) AS d0,
           m * m + f * f + power(r - 0.60, 2) AS d1,
           power(m - 0.40, 2) + power(f - 0.40, 2) + power(r - 0.10, 2) AS d2
    FROM scaled
),
assigned AS (
    SELECT month, CustomerId,
           CASE WHEN d0 - least(d0, d1, d2) < 1e-9 THEN 0 WHEN d1 - least(d0, d1, d2) < 1e-9 THEN 1 ELSE 2 END AS Cluster
    FROM distances
),
moves AS (
    SELECT month, coalesce(lag(Cluster) OVER (PARTITION BY CustomerId ORDER BY month), -1) AS from_cluster, Cluster AS to_cluster
    FROM assigned
)
SELECT CAST(month AS DATE) AS month, from_cluster, to_cluster, count(*) AS n_customers
FROM moves
GROUP BY ALL
