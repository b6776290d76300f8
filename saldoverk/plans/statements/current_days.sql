-- uses: current_years
SELECT book_id, unnest(generate_series(year_start, year_end, INTERVAL 1 DAY))::DATE AS day FROM current_years
