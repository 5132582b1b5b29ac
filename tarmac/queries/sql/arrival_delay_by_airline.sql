-- uses: airline_scorecard
SELECT airline, sum_arr_delay, avg_arr_delay FROM airline_scorecard
