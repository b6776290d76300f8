-- uses: settlements, current_years
SELECT book_id, side, owner_guid, count(*) AS invoice_count,
       sum(if(age BETWEEN 0 AND 30, open_cents, 0))::BIGINT AS days_0_30_cents,
       sum(if(age BETWEEN 31 AND 60, open_cents, 0))::BIGINT AS days_31_60_cents,
       sum(if(age BETWEEN 61 AND 90, open_cents, 0))::BIGINT AS days_61_90_cents,
       sum(if(age > 90, open_cents, 0))::BIGINT AS over_90_cents,
       sum(open_cents)::BIGINT AS total_cents, max(age)::INT AS oldest_days
FROM (SELECT *, year_end - invoice_date AS age FROM settlements JOIN current_years USING (book_id))
WHERE as_of = 'year end' AND open_cents <> 0
GROUP BY ALL
