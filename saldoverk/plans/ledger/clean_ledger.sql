-- uses: ledgers
SELECT book_id, split_guid, post_date, enter_date, description, tx_guid, memo, name, account_type, code, invoice_id,
       customer_id, customer_name, vendor_id, vendor_name, round_even(value / 10000, 0)::BIGINT AS value_cents,
       current_year
FROM ledgers
WHERE mode = 'best'
