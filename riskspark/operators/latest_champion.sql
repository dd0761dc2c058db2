-- Latest registered version of each model name.
WITH runs AS (SELECT * FROM model_runs QUALIFY row_number() OVER (PARTITION BY run_id) = 1)
SELECT registered_name, registered_version, run_id, model_path FROM runs
WHERE registered_name IS NOT NULL AND registered_version IS NOT NULL AND status = 'FINISHED'
QUALIFY row_number() OVER (PARTITION BY registered_name ORDER BY registered_version DESC, start_time DESC, run_id DESC) = 1
