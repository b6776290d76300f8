-- uses: clean_ledger
SELECT DISTINCT book_id, customer_id, customer_name
FROM clean_ledger
WHERE current_year AND customer_id IS NOT NULL AND customer_name IS NOT NULL
