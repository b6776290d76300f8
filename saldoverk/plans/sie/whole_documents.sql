-- uses: header_lines, account_sections, object_lists, voucher_sections, current_years
-- The document once for each way of matching invoices, put together as text and then cut into lines.
WITH exported AS (
    SELECT unnest(['best', 'all']) AS mode, book_id, string_agg(line, chr(10) ORDER BY line_no) AS header
    FROM header_lines JOIN current_years USING (book_id)
    GROUP BY book_id
), records AS (
    SELECT mode, book_id, section, 0 AS block, seq, line FROM account_sections
    UNION ALL
    SELECT mode, book_id, 6, 0, unnest([1, 2, 3]), unnest(['#DIM 8 Kund', '#DIM 9 Leverantör', '#DIM 10 Faktura'])
    FROM exported
    UNION ALL
    SELECT mode, book_id, 7, 0, seq, line FROM object_lists
    UNION ALL
    SELECT mode, book_id, unnest([2, 3, 4, 5, 6, 7]), 1, 0, '' FROM exported
    UNION ALL
    SELECT mode, book_id, 8, voucher_no, seq, line FROM voucher_sections
), texts AS (
    SELECT mode, book_id,
           string_split(header || chr(10) || string_agg(line, chr(10) ORDER BY section, block, seq), chr(10)) AS lines
    FROM exported JOIN records USING (mode, book_id)
    GROUP BY mode, book_id, header
)
SELECT mode, book_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line FROM texts
