-- uses: ledgers, numbered_vouchers
-- The journal once for each way of matching invoices.
SELECT mode, book_id, split_guid,
       row_number() OVER (PARTITION BY mode, book_id ORDER BY voucher_no, code, split_guid, invoice_guid) AS journal_no,
       voucher_no,
       row_number() OVER (PARTITION BY mode, book_id, voucher_no ORDER BY code, split_guid, invoice_guid)::INT
           AS line_no,
       code,
       concat_ws(' ',
           '"8" "' || replace(nullif(customer_id, ''), '"', '\"') || '"',
           '"9" "' || replace(nullif(vendor_id, ''), '"', '\"') || '"',
           '"10" "' || replace(nullif(invoice_id, ''), '"', '\"') || '"') AS objects,
       round_even(value / 10000, 0)::BIGINT AS value_cents, memo
FROM ledgers JOIN numbered_vouchers USING (book_id, tx_guid)
