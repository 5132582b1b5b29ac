-- uses: curve_points
SELECT model_name, threshold, precision, recall,
    2 * precision * recall / (precision + recall + 1e-9) AS f1
FROM curve_points WHERE has_both_classes
