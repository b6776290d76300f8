-- uses: journals
SELECT * EXCLUDE (mode) FROM journals WHERE mode = 'best'
