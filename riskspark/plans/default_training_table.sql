-- The features of each borrower before each settled month, and the outcome of that month.
WITH parsed AS (
    SELECT CustomerId,
           CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS amt,
           CAST(CASE WHEN regexp_matches(TransactionStartTime, '(Z|[+-][0-9]{2}:[0-9]{2})$')
                     THEN TransactionStartTime ELSE TransactionStartTime || 'Z' END AS TIMESTAMPTZ)
               AT TIME ZONE 'UTC' AS ts,
           ProductCategory, ChannelId
    FROM transactions
    WHERE CustomerId IS NOT NULL
),
settled AS (
    SELECT CustomerId, period, max(defaulted) AS defaulted
    FROM loan_outcomes WHERE defaulted IN (0, 1) GROUP BY CustomerId, period
),
t AS (
    SELECT parsed.*, period, defaulted FROM parsed JOIN settled USING (CustomerId) WHERE ts < CAST(period AS TIMESTAMP)
),
s AS (
    SELECT CustomerId, period,
           coalesce(sum(amt), 0.0) AS Amount_sum,
           coalesce(avg(amt), 0.0) AS Amount_mean,
           coalesce(stddev_samp(amt), 0.0) AS Amount_std,
           coalesce(min(amt), 0.0) AS Amount_min,
           coalesce(max(amt), 0.0) AS Amount_max,
           coalesce(avg(hour(ts)), 0.0) AS Hour_mean,
           coalesce(stddev_samp(hour(ts)), 0.0) AS Hour_std,
           coalesce(avg(day(ts)), 0.0) AS Day_mean,
           coalesce(avg(month(ts)), 0.0) AS Month_mean
    FROM t GROUP BY CustomerId, period
),
cat AS (
    SELECT CustomerId, period, v FROM (
        SELECT CustomerId, period, ProductCategory AS v,
               row_number() OVER (PARTITION BY CustomerId, period ORDER BY count(*) DESC, ProductCategory) AS r
        FROM t WHERE ProductCategory IS NOT NULL GROUP BY CustomerId, period, ProductCategory) WHERE r = 1
),
ch AS (
    SELECT CustomerId, period, v FROM (
        SELECT CustomerId, period, ChannelId AS v,
               row_number() OVER (PARTITION BY CustomerId, period ORDER BY count(*) DESC, ChannelId) AS r
        FROM t WHERE ChannelId IS NOT NULL GROUP BY CustomerId, period, ChannelId) WHERE r = 1
)
SELECT s.*, coalesce(cat.v, 'Unknown') AS modal_category, coalesce(ch.v, 'Unknown') AS modal_channel, settled.defaulted
FROM s JOIN settled USING (CustomerId, period)
LEFT JOIN cat USING (CustomerId, period) LEFT JOIN ch USING (CustomerId, period)
