-- uses: account_ancestors, reported_postings, current_years
WITH own AS (
    SELECT book_id, account_guid, sum(value) AS own
    FROM reported_postings WHERE code < 3000 OR current_year GROUP BY ALL
), depths AS (
    SELECT book_id, account_guid AS ancestor, max(distance) AS depth
    FROM account_ancestors GROUP BY book_id, account_guid
)
SELECT book_id, ancestor AS account_guid, depth, count(*) - 1 AS descendant_count,
       round_even(coalesce(sum(own) FILTER (distance = 0), 0) / 10000, 0)::BIGINT AS own_cents,
       round_even(coalesce(sum(own), 0) / 10000, 0)::BIGINT AS total_cents
FROM account_ancestors
JOIN current_years USING (book_id)
JOIN depths USING (book_id, ancestor)
LEFT JOIN own USING (book_id, account_guid)
GROUP BY book_id, ancestor, depth
