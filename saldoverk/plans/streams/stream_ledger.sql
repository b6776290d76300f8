-- uses: clean_ledger
SELECT book_id, split_guid, tx_guid, post_date, code, memo, invoice_id, customer_id, vendor_id, value_cents
FROM clean_ledger
