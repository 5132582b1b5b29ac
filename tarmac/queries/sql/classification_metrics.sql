-- uses: metrics_by_cut
SELECT * EXCLUDE (cut) FROM metrics_by_cut WHERE cut = 'default'
