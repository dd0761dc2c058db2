-- Indicator vocabulary: one row per distinct modal category and modal channel.
WITH customers AS (SELECT DISTINCT CustomerId FROM transactions WHERE CustomerId IS NOT NULL),
cat AS (
    SELECT CustomerId, v FROM (
        SELECT CustomerId, ProductCategory AS v,
               row_number() OVER (PARTITION BY CustomerId ORDER BY count(*) DESC, ProductCategory) AS r
        FROM transactions WHERE CustomerId IS NOT NULL AND ProductCategory IS NOT NULL
        GROUP BY CustomerId, ProductCategory) WHERE r = 1
),
ch AS (
    SELECT CustomerId, v FROM (
        SELECT CustomerId, ChannelId AS v,
               row_number() OVER (PARTITION BY CustomerId ORDER BY count(*) DESC, ChannelId) AS r
        FROM transactions WHERE CustomerId IS NOT NULL AND ChannelId IS NOT NULL
        GROUP BY CustomerId, ChannelId) WHERE r = 1
),
m AS (
    SELECT coalesce(cat.v, 'Unknown') AS modal_category, coalesce(ch.v, 'Unknown') AS modal_channel
    FROM customers c LEFT JOIN cat USING (CustomerId) LEFT JOIN ch USING (CustomerId)
),
levels AS (
    SELECT DISTINCT 'Cat' AS kind, 0 AS k, modal_category AS value FROM m
    UNION ALL
    SELECT DISTINCT 'Channel' AS kind, 1 AS k, modal_channel AS value FROM m
)
SELECT kind, value, kind || '_' || value AS column_name,
       CAST(row_number() OVER (ORDER BY k, value) - 1 AS INTEGER) AS position
FROM levels
