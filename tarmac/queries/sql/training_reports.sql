SELECT run_id, try_cast(report_json AS JSON) AS report, report ->> 'best_model' AS best_model
FROM metric_reports
