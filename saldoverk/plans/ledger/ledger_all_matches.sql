-- uses: ledgers
SELECT book_id, split_guid, invoice_guid, tx_guid, post_date, code, invoice_id, customer_id, customer_name,
       vendor_id, vendor_name, round_even(value / 10000, 0)::BIGINT AS value_cents
FROM ledgers
WHERE mode = 'all'
