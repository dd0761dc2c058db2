-- Amount statistics per customer.
SELECT CustomerId,
       coalesce(sum(amt), 0.0) AS Amount_sum,
       avg(amt) AS Amount_mean,
       stddev_samp(amt) AS Amount_std,
       min(amt) AS Amount_min,
       max(amt) AS Amount_max
FROM (SELECT CustomerId, CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS amt FROM transactions)
WHERE CustomerId IS NOT NULL
GROUP BY CustomerId
