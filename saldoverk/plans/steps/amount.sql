-- uses: valued_splits
SELECT book_id, split_guid, value::BIGINT AS value_millionths FROM valued_splits
