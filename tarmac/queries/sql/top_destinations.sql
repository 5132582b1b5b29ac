-- uses: top_airports
SELECT * EXCLUDE (sheet) FROM top_airports WHERE sheet = 'dest'
