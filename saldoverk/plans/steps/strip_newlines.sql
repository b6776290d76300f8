SELECT DISTINCT book_id, guid AS tx_guid, description, replace(description, chr(10), '') AS one_line
FROM book_transactions
