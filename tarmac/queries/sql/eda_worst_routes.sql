-- uses: explore_delays
SELECT item AS route, total_flights, delay_rate_pct, avg_arr_delay
FROM explore_delays WHERE section = 'route'
