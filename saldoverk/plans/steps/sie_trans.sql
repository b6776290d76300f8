-- uses: sie_voucher_records, voucher_lines
SELECT book_id, split_guid, line
FROM sie_voucher_records JOIN (SELECT *, line_no + 2 AS seq FROM voucher_lines) USING (book_id, voucher_no, seq)
