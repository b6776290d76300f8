-- uses: postings
-- Every transaction with the sorted list of its postings, as they are and negated.
SELECT book_id, tx_guid, post_date, lower(trim(description, ' ')) AS label,
       list_sort(list([code, value])) AS pairs, list_sort(list([code, -value])) AS negated_pairs,
       round_even(sum(greatest(value, 0)) / 10000, 0)::BIGINT AS debit_cents
FROM postings
GROUP BY book_id, tx_guid, post_date, description
