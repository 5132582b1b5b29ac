-- uses: threshold_sweep
SELECT * FROM threshold_sweep
UNION ALL SELECT DISTINCT model_name, NULL, 1, 0, NULL FROM threshold_sweep
