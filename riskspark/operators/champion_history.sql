-- Each registered version with its session's champion run.
WITH runs AS (SELECT * FROM model_runs QUALIFY row_number() OVER (PARTITION BY run_id) = 1),
c AS (
    SELECT *, CASE run_name WHEN 'LogisticRegression' THEN 0 WHEN 'RandomForest' THEN 1
                            WHEN 'XGBoost' THEN 2 ELSE 3 END AS fam
    FROM runs
    WHERE run_name IS NOT NULL AND status = 'FINISHED' AND roc_auc IS NOT NULL AND NOT isnan(roc_auc) AND roc_auc > 0
),
champ AS (
    SELECT session_id, run_id, run_name, roc_auc FROM c
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY roc_auc DESC, fam, start_time DESC, run_id DESC) = 1
)
SELECT r.registered_name, r.registered_version, r.session_id, r.start_time AS registered_at,
       champ.run_id AS champion_run_id, champ.run_name AS champion_family, champ.roc_auc
FROM runs r LEFT JOIN champ ON r.session_id = champ.session_id
WHERE r.registered_name IS NOT NULL AND r.registered_version IS NOT NULL AND r.status = 'FINISHED'
