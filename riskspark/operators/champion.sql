-- Champion family run of each training session.
WITH runs AS (SELECT * FROM model_runs QUALIFY row_number() OVER (PARTITION BY run_id) = 1),
c AS (
    SELECT *, CASE run_name WHEN 'LogisticRegression' THEN 0 WHEN 'RandomForest' THEN 1
                            WHEN 'XGBoost' THEN 2 ELSE 3 END AS fam
    FROM runs
    WHERE run_name IS NOT NULL AND status = 'FINISHED' AND roc_auc IS NOT NULL AND NOT isnan(roc_auc) AND roc_auc > 0
)
SELECT session_id, experiment_id, run_id, run_name, roc_auc FROM c
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY roc_auc DESC, fam, start_time DESC, run_id DESC) = 1
