-- uses: valued_splits, dated_transactions
WITH RECURSIVE touches AS (
    SELECT DISTINCT book_id, tx_guid, lot_guid
    FROM valued_splits JOIN dated_transactions USING (book_id, tx_guid)
    WHERE lot_guid IS NOT NULL
), reach AS (
    SELECT book_id, lot_guid, lot_guid AS origin FROM touches
    UNION
    SELECT r.book_id, b.lot_guid, r.origin
    FROM reach r
    JOIN touches a ON a.book_id = r.book_id AND a.lot_guid = r.lot_guid
    JOIN touches b ON b.book_id = a.book_id AND b.tx_guid = a.tx_guid
    WHERE b.lot_guid > r.origin
), lots AS (
    SELECT book_id, lot_guid, min(origin) AS group_lot FROM reach GROUP BY ALL
), sizes AS (
    SELECT book_id, group_lot, count(DISTINCT lot_guid) AS lot_count, count(DISTINCT tx_guid) AS transaction_count
    FROM lots JOIN touches USING (book_id, lot_guid)
    GROUP BY ALL
)
SELECT * FROM lots JOIN sizes USING (book_id, group_lot)
