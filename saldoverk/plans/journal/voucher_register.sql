-- uses: numbered_vouchers
SELECT book_id, tx_guid, voucher_no, post_date, description, line_count,
       round_even(debit / 10000, 0)::BIGINT AS debit_cents, round_even(credit / 10000, 0)::BIGINT AS credit_cents
FROM numbered_vouchers
