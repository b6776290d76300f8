-- uses: voucher_lines
SELECT book_id, split_guid, objects FROM voucher_lines
