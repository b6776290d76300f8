-- Each split once, with its value in millionths, halves away from zero.
SELECT book_id, guid AS split_guid, tx_guid, account_guid, lot_guid,
       coalesce(replace(memo, chr(10), ''), '') AS memo,
       ratios[1] AS value, ratios[2] AS value_by_own_denom, value_denom <> quantity_denom AS denoms_differ
FROM (
    SELECT DISTINCT *, [
        sign(value_num) * sign(denom) * ((abs(value_num::HUGEINT) * 2000000 + abs(denom))
            // (2 * abs(nullif(denom, 0))))
        FOR denom IN [quantity_denom::HUGEINT, value_denom::HUGEINT]
    ] AS ratios
    FROM book_splits
)
