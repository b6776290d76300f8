SELECT book_id, start_date AS year_start, end_date AS year_end FROM book_periods WHERE year_code = 0
