-- uses: cause_minutes
SELECT delay_cause, round(total_minutes) AS total_minutes FROM cause_minutes
