-- uses: curve_points
SELECT model_name, threshold, true_positives, false_positives, recall AS tpr, fpr
FROM curve_points WHERE has_both_classes
UNION ALL SELECT DISTINCT model_name, NULL, 0, 0, 0, 0 FROM curve_points WHERE has_both_classes
