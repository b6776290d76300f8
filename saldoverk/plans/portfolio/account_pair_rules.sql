-- uses: postings
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY code) AS sets FROM (SELECT DISTINCT book_id, tx_guid, code FROM postings)
)
SELECT a.code AS if_code, b.code AS then_code, count(*) AS pair_count, count(*) / a.sets AS confidence,
       count(*) / a.sets / (b.sets / (SELECT count(DISTINCT (book_id, tx_guid)) FROM postings)) AS lift
FROM members a JOIN members b USING (book_id, tx_guid)
WHERE a.code <> b.code
GROUP BY a.code, b.code, a.sets, b.sets
HAVING pair_count >= 5 AND confidence >= 0.5
