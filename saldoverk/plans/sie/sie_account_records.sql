-- uses: account_sections
SELECT * EXCLUDE (mode) FROM account_sections WHERE mode = 'best'
