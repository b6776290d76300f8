-- uses: sie_account_records
SELECT book_id, split_part(line, ' ', 2)::INT AS code, line FROM sie_account_records WHERE section = 2
