-- uses: reported_models
SELECT run_id, model_name,
    round(COLUMNS(* EXCLUDE (run_id, model_name, is_best))::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE,
    is_best
FROM reported_models
