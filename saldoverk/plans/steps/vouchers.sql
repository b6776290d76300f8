-- uses: voucher_register
SELECT book_id, post_date, description, tx_guid, line_count, debit_cents, credit_cents FROM voucher_register
