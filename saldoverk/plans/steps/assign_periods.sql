-- uses: period_postings
SELECT book_id, year_code, code, split_guid FROM period_postings WHERE counts
