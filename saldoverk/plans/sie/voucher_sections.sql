-- uses: journals, numbered_vouchers
-- The voucher section once for each way of matching invoices.
WITH rendered AS (
    SELECT mode, book_id, voucher_no,
           [printf('#VER A %d %s "%s"', voucher_no, day, replace(description, '"', '\"')), '{']
           || list(
               printf('#TRANS %d {%s} %s %s "%s"', code, objects, (value_cents * 0.01)::TEXT, day,
                   replace(memo, '"', '\"'))
               ORDER BY line_no
           )
           || ['}'] AS lines
    FROM journals
    JOIN (SELECT *, strftime(post_date, '%Y%m%d') AS day FROM numbered_vouchers) USING (book_id, voucher_no)
    GROUP BY mode, book_id, voucher_no, day, description
)
SELECT mode, book_id, voucher_no, generate_subscripts(lines, 1)::INT AS seq, unnest(lines) AS line FROM rendered
