-- uses: explore_delays
SELECT item AS airline, total_flights, delay_rate_pct FROM explore_delays WHERE section = 'airline'
