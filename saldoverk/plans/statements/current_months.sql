-- uses: current_days
SELECT DISTINCT book_id, last_day(day) AS month FROM current_days
