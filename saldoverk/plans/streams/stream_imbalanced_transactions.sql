-- uses: dated_transactions, valued_splits
SELECT book_id, tx_guid,
       CASE WHEN count(t.tx_guid) = 0 THEN 'no_transaction'
            WHEN count(split_guid) = 0 THEN 'no_splits'
            WHEN count(value) < count(split_guid) THEN 'bad_amount'
            WHEN abs(sum(value)) > 1000 THEN 'imbalanced'
       END AS problem,
       count(split_guid) AS split_count, coalesce(sum(value), 0)::BIGINT AS balance_millionths
FROM dated_transactions t FULL JOIN (FROM valued_splits WHERE tx_guid IS NOT NULL) USING (book_id, tx_guid)
GROUP BY 1, 2
HAVING problem IS NOT NULL
