-- uses: metrics_by_cut
SELECT model_name, accuracy, precision, recall, f1, roc_auc, threshold,
    1 = row_number() OVER (
        ORDER BY round(roc_auc, 12) DESC,
            list_position(['logistic_regression', 'random_forest', 'boosted_trees'], model_name),
            model_name
    ) AS is_best
FROM metrics_by_cut WHERE cut = 'tuned' AND roc_auc IS NOT NULL
