SELECT book_id, year_code, year(end_date)::INT AS fiscal_year FROM book_periods
