-- uses: period_postings
SELECT book_id, year_code, code,
       count(*) FILTER (entered_on > end_date) AS late_postings,
       max(entered_on) FILTER (entered_on > end_date) AS last_entered,
       round_even(sum(if(entered_on > end_date, 0, value)) / 10000, 0)::BIGINT AS known_cents,
       round_even(sum(value) / 10000, 0)::BIGINT AS final_cents
FROM period_postings
WHERE counts
GROUP BY book_id, year_code, code
HAVING late_postings > 0
