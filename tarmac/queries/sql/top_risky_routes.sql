-- uses: route_risk
SELECT *, row_number() OVER (
    PARTITION BY model_name ORDER BY round(avg_predicted_risk, 10) DESC, route
)::INT AS risk_rank
FROM route_risk
QUALIFY risk_rank <= 20
