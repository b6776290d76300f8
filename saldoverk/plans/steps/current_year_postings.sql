-- uses: through_year_end, current_years
SELECT through_year_end.* FROM through_year_end JOIN current_years USING (book_id) WHERE post_date >= year_start
