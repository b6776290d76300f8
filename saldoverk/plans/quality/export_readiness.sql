-- uses: rejected_rows, imbalanced_vouchers, invoice_matches, current_years
WITH books AS (
    SELECT book_id FROM book_transactions UNION SELECT book_id FROM book_periods UNION SELECT book_id FROM book_headers
), bad_periods AS (
    SELECT p.book_id
    FROM book_periods p
    LEFT JOIN book_periods earlier ON earlier.book_id = p.book_id AND earlier.year_code = p.year_code - 1
    WHERE p.start_date > p.end_date OR p.start_date <> earlier.end_date + 1
), ambiguous AS (
    SELECT book_id, split_guid FROM invoice_matches WHERE match_rule < 4 GROUP BY ALL HAVING count(*) > 1
), facts AS (
    SELECT book_id,
           book_id IN (SELECT book_id FROM book_headers) AS has_header,
           book_id IN (SELECT book_id FROM current_years) AS has_year,
           book_id IN (SELECT book_id FROM current_years EXCEPT FROM bad_periods) AS periods_ok,
           (SELECT count(*) FROM rejected_rows r WHERE r.book_id = b.book_id) AS rejected_count,
           (SELECT count(*) FROM imbalanced_vouchers v WHERE v.book_id = b.book_id) AS imbalanced_count,
           (SELECT count(*) FROM ambiguous a WHERE a.book_id = b.book_id) AS ambiguous_splits
    FROM books b
)
SELECT *, CASE WHEN NOT has_header OR NOT has_year THEN 'blocked'
               WHEN periods_ok AND rejected_count = 0 AND imbalanced_count = 0 AND ambiguous_splits = 0 THEN 'clean'
               ELSE 'warnings' END AS status
FROM facts
