-- uses: voucher_lines
SELECT book_id, split_guid, journal_no FROM voucher_lines
