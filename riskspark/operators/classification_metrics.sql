-- Accuracy, precision, recall and F1 of the positive class per run.
WITH c AS (
    SELECT run_id,
           count_if(label = 1 AND predicted = 1) AS tp,
           count_if(label = 0 AND predicted = 1) AS fp,
           count_if(label = 1 AND predicted = 0) AS fn,
           count_if(label = 0 AND predicted = 0) AS tn
    FROM scored_holdout WHERE predicted IS NOT NULL GROUP BY run_id
)
SELECT run_id,
       CAST(tp + fp + fn + tn AS BIGINT) AS n_rows,
       CASE WHEN tp + fp + fn + tn = 0 THEN 0.0 ELSE (tp + tn)::DOUBLE / (tp + fp + fn + tn) END AS accuracy,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE (2 * tp)::DOUBLE / (2 * tp + fp + fn) END AS f1
FROM c
