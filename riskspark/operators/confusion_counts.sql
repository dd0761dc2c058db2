-- Confusion counts per run over rows with a predicted class.
SELECT run_id,
       count_if(label = 1 AND predicted = 1) AS tp,
       count_if(label = 0 AND predicted = 1) AS fp,
       count_if(label = 1 AND predicted = 0) AS fn,
       count_if(label = 0 AND predicted = 0) AS tn
FROM scored_holdout
WHERE predicted IS NOT NULL
GROUP BY run_id
