-- Long-form indicators: one row per customer and vocabulary column.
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
    SELECT c.CustomerId, coalesce(cat.v, 'Unknown') AS modal_category, coalesce(ch.v, 'Unknown') AS modal_channel
    FROM customers c LEFT JOIN cat USING (CustomerId) LEFT JOIN ch USING (CustomerId)
),
levels AS (
    SELECT DISTINCT 'Cat' AS kind, modal_category AS value FROM m
    UNION ALL
    SELECT DISTINCT 'Channel' AS kind, modal_channel AS value FROM m
)
SELECT m.CustomerId, l.kind || '_' || l.value AS column_name,
       CAST(CASE WHEN (l.kind = 'Cat' AND m.modal_category = l.value)
                   OR (l.kind = 'Channel' AND m.modal_channel = l.value) THEN 1 ELSE 0 END AS INTEGER) AS indicator
FROM m, levels l
