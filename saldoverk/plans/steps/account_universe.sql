-- uses: chart_of_accounts
SELECT book_id, kind, code FROM chart_of_accounts
