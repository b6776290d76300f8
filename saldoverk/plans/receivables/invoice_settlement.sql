-- uses: settlements
SELECT * EXCLUDE (as_of) FROM settlements WHERE as_of = 'today'
