-- The run table after merging the logged runs: one row per run_id.
SELECT * FROM model_runs QUALIFY row_number() OVER (PARTITION BY run_id) = 1
