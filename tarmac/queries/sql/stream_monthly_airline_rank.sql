-- uses: monthly_airline_rank
SELECT * FROM monthly_airline_rank
