-- uses: valued_splits
SELECT book_id, split_guid, (cents * 0.01)::TEXT AS plain,
       format('{}{:,}.{:02d}', if(cents < 0, '-', ''), abs(cents) // 100, abs(cents) % 100) AS grouped
FROM (SELECT *, round_even(value / 10000, 0)::BIGINT AS cents FROM valued_splits)
