-- Best complete grid candidate of each run by mean fold AUC.
WITH f AS (
    SELECT * FROM cv_scores WHERE fold IN (0, 1, 2)
    QUALIFY row_number() OVER (PARTITION BY run_id, candidate, fold) = 1
),
m AS (
    SELECT run_id, candidate, any_value(params) AS params, CASE WHEN max(CASE WHEN isnan(CAST(CAST(auc AS VARCHAR) AS DOUBLE)) THEN 1 ELSE 0 END) = 1 THEN 'NaN'::DOUBLE
                ELSE avg(TRY_CAST(auc AS DECIMAL(20, 10))) END AS mean_auc,
           sum(TRY_CAST(auc AS DECIMAL(20, 10))) AS exact_sum
    FROM f GROUP BY run_id, candidate HAVING count(DISTINCT fold) FILTER (WHERE auc IS NOT NULL) = 3
)
SELECT run_id, candidate, params, mean_auc FROM m
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY CASE WHEN isnan(mean_auc) THEN NULL ELSE exact_sum END DESC NULLS LAST, candidate) = 1
