-- uses: postings, current_years
SELECT *, post_date >= year_start AS current_year
FROM postings JOIN current_years USING (book_id)
WHERE post_date <= year_end
