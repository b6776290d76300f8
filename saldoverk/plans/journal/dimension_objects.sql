-- uses: object_lists
SELECT * EXCLUDE (mode) FROM object_lists WHERE mode = 'best'
