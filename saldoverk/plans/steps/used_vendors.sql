-- uses: clean_ledger
SELECT DISTINCT book_id, vendor_id, vendor_name
FROM clean_ledger
WHERE current_year AND vendor_id IS NOT NULL AND vendor_name IS NOT NULL
