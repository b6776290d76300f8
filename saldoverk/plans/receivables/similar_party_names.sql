WITH parties AS (
    SELECT book_id, side, guid, regexp_extract_all(lower(name), '[^ \t\r\n]') AS letters
    FROM (SELECT *, 'customer' AS side FROM book_customers UNION ALL SELECT *, 'vendor' FROM book_vendors)
    WHERE len(letters) > 0
), shortened AS (
    SELECT *, array_to_string(letters, '') AS plain,
           [coalesce(array_to_string(letters[:i - 1] || letters[i + 1:], ''), '')
               FOR i IN generate_series(1, len(letters))]
               AS less_one
    FROM parties
)
SELECT book_id, side, a.guid AS guid_a, b.guid AS guid_b, if(a.plain = b.plain, 0, 1) AS distance
FROM shortened a JOIN shortened b USING (book_id, side)
WHERE a.guid < b.guid
  AND (list_contains(a.less_one, b.plain)
       OR list_contains(b.less_one, a.plain)
       OR list_contains([pair[1] = pair[2] FOR pair IN list_zip(a.less_one, b.less_one)], true))
