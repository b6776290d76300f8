-- uses: header_records
WITH candidates AS (
    SELECT book_id, line_no, list(value ORDER BY field_no) AS fields FROM header_records WHERE tag = '#RAR' GROUP BY ALL
), stated AS (
    SELECT book_id, try_cast(fields[2] AS INT) AS year_code,
           try_strptime(fields[3], '%Y%m%d')::DATE AS header_start,
           try_strptime(fields[4], '%Y%m%d')::DATE AS header_end
    FROM candidates
    WHERE regexp_full_match(fields[2] || chr(10) || fields[3] || chr(10) || fields[4],
        '-?[0-9]{1,9}\n[0-9]{8}\n[0-9]{8}')
      AND year(header_start) > 0 AND year(header_end) > 0
    QUALIFY row_number() OVER (PARTITION BY book_id, year_code ORDER BY line_no) = 1
)
SELECT book_id, year_code, header_start, header_end, start_date, end_date,
       CASE WHEN header_start IS NULL THEN 'not_in_header'
            WHEN start_date IS NULL THEN 'not_in_periods'
            WHEN (header_start, header_end) = (start_date, end_date) THEN 'ok'
            ELSE 'differs'
       END AS status
FROM stated FULL JOIN book_periods USING (book_id, year_code)
