-- uses: reported_postings
SELECT book_id, tx_guid, post_date, description, coalesce(entered_on > year_end, false) AS late,
       row_number() OVER (PARTITION BY book_id ORDER BY post_date, description, tx_guid) AS voucher_no,
       count(*) AS line_count, sum(greatest(value, 0)) AS debit, sum(least(value, 0)) AS credit
FROM reported_postings
WHERE current_year
GROUP BY book_id, tx_guid, post_date, description, late
