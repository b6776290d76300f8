-- uses: voucher_sections
SELECT * EXCLUDE (mode) FROM voucher_sections WHERE mode = 'best'
