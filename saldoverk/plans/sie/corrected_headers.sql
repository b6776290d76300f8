-- uses: header_lines, header_records
WITH stated AS (
    SELECT DISTINCT book_id, line_no FROM header_records WHERE tag = '#RAR'
), whole_lines AS (
    SELECT * FROM header_lines QUALIFY line <> '' OR line_no < max(line_no) OVER (PARTITION BY book_id)
), lines AS (
    SELECT book_id, line_no, 0 AS year_code, line
    FROM whole_lines ANTI JOIN stated USING (book_id, line_no) SEMI JOIN book_periods USING (book_id)
    UNION ALL
    SELECT book_id, (SELECT min(line_no) FROM stated s WHERE s.book_id = p.book_id), year_code,
           concat_ws(' ', '#RAR', year_code, strftime(start_date, '%Y%m%d'), strftime(end_date, '%Y%m%d'))
    FROM book_periods p
)
SELECT book_id,
       coalesce(string_agg(line || chr(10), '' ORDER BY line_no NULLS LAST, year_code DESC), h.content) AS content
FROM book_headers h LEFT JOIN lines USING (book_id)
GROUP BY book_id, h.content
