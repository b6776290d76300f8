-- uses: sie_voucher_records, numbered_vouchers
SELECT book_id, tx_guid, line
FROM sie_voucher_records JOIN numbered_vouchers USING (book_id, voucher_no)
WHERE NOT starts_with(line, '#TRANS')
