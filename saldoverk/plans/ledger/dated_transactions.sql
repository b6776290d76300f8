-- Each transaction once, with its two timestamps read as days.
SELECT book_id, guid AS tx_guid, num, post_date AS raw_post_date,
       replace(enter_date, chr(10), '') AS enter_date,
       coalesce(replace(description, chr(10), ''), '') AS description,
       days[1] AS post_date, days[2] AS entered_on
FROM (
    SELECT DISTINCT *, [
        CASE WHEN regexp_full_match(day, '[0-9]{8}') AND day >= '0001' THEN try_strptime(day, '%Y%m%d')::DATE END
        FOR day IN [left(replace(replace(text, chr(10), ''), '-', ''), 8) FOR text IN [post_date, enter_date]]
    ] AS days
    FROM book_transactions
)
