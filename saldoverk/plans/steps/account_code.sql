-- uses: coded_accounts
SELECT book_id, account_guid, raw_code, code FROM coded_accounts
