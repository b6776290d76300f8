-- uses: dated_transactions
SELECT book_id, tx_guid, year_code, post_date, entered_on, (entered_on - end_date)::INT AS days_after_end
FROM dated_transactions JOIN book_periods USING (book_id)
WHERE post_date BETWEEN start_date AND end_date AND entered_on > end_date
