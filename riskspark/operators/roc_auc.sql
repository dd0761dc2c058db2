-- Exact ROC AUC per run, equal scores counting one half.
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
