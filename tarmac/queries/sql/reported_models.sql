-- uses: training_reports
SELECT run_id, entry.key AS model_name,
    unnest(from_json(entry.value, '{
        "accuracy": "DOUBLE", "precision": "DOUBLE", "recall": "DOUBLE",
        "f1": "DOUBLE", "roc_auc": "DOUBLE", "threshold": "DOUBLE"
    }')),
    (entry.key = best_model) IS TRUE AS is_best
FROM (
    SELECT *, unnest(map_entries(try_cast(report -> 'metrics' AS MAP(VARCHAR, JSON)))) AS entry
    FROM training_reports
)
