-- uses: reported_postings
SELECT book_id, split_guid, post_date, code, round_even(value / 10000, 0)::BIGINT AS value_cents FROM reported_postings
