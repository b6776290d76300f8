SELECT book_id, guid AS account_guid, parent_guid,
       replace(name, chr(10), '') AS name, replace(account_type, chr(10), '') AS account_type, code AS raw_code,
       CASE WHEN regexp_full_match(bare, '[+-]?[0-9]{1,9}(\.[0-9]*)?') THEN split_part(bare, '.', 1)::INT END AS code
FROM (SELECT *, trim(replace(code, chr(10), ''), ' ') AS bare FROM book_accounts)
