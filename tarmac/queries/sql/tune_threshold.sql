-- uses: threshold_sweep
SELECT * FROM threshold_sweep WHERE recall >= 0.4
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, threshold) = 1
