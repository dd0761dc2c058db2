-- Logged hold-out AUC and F1 beside the values recomputed from scored rows.
WITH runs AS (SELECT * FROM model_runs QUALIFY row_number() OVER (PARTITION BY run_id) = 1),
auc AS (
WITH g AS (
    SELECT run_id, probability AS p, count_if(label = 1) AS pos, count_if(label = 0) AS neg
    FROM scored_holdout
    WHERE probability IS NOT NULL AND NOT isnan(probability)
    GROUP BY run_id, probability
),
r AS (
    SELECT *, coalesce(sum(neg) OVER (PARTITION BY run_id ORDER BY p
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
    FROM g
)
SELECT run_id, CAST(sum(pos) AS BIGINT) AS n_pos, CAST(sum(neg) AS BIGINT) AS n_neg,
       CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN NULL
            ELSE sum(pos * (below + neg / 2.0)) / (sum(pos)::DOUBLE * sum(neg)) END AS roc_auc
FROM r
GROUP BY run_id
),
cls AS (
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
),
present AS (SELECT DISTINCT run_id FROM scored_holdout)
SELECT r.run_id, r.roc_auc AS logged_roc_auc, auc.roc_auc, auc.roc_auc - r.roc_auc AS auc_diff,
       r.f1 AS logged_f1, cls.f1, cls.f1 - r.f1 AS f1_diff
FROM runs r JOIN present USING (run_id) LEFT JOIN auc USING (run_id) LEFT JOIN cls USING (run_id)
WHERE r.run_name IS NOT NULL AND r.status = 'FINISHED'
