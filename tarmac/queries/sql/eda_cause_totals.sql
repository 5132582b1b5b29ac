-- uses: cause_minutes
SELECT * FROM cause_minutes
