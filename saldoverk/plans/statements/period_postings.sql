-- uses: reported_postings
-- Every posting beside every period of its book, and whether it is in that period's statement.
SELECT *, year(end_date)::INT AS fiscal_year,
       post_date <= end_date AND (code < 3000 OR post_date >= start_date) AS counts
FROM reported_postings JOIN book_periods USING (book_id)
