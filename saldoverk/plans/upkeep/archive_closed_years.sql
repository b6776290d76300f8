-- uses: postings
WITH cuts AS (
    SELECT book_id, least(min(start_date), min(end_date)) AS cut FROM book_periods GROUP BY book_id
), dated AS (
    SELECT *, coalesce(post_date < cut, false) AS archived FROM postings LEFT JOIN cuts USING (book_id)
), judged AS (
    SELECT *, sum(if(archived, value, 0)) OVER lot <> 0 OR bool_or(NOT archived) OVER lot AS is_open
    FROM dated
    WINDOW lot AS (PARTITION BY book_id, lot_guid)
)
SELECT book_id, split_guid, code, lot_guid, post_date, TRY_CAST(value AS BIGINT) AS value_millionths,
       1::BIGINT AS source_count
FROM judged
WHERE NOT archived
UNION ALL
SELECT book_id, NULL, code, if(is_open, lot_guid, NULL), cut - 1, TRY_CAST(sum(value) AS BIGINT), count(*)
FROM judged
WHERE archived
GROUP BY book_id, code, if(is_open, lot_guid, NULL), cut
