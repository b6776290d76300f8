-- uses: ledgers
SELECT book_id,
       row_number() OVER (
           PARTITION BY book_id ORDER BY regexp_replace(raw_post_date, '[^0-9]', '', 'g'), tx_guid, split_guid
       ) AS row_no,
       strftime(post_date, '%Y%m%d') AS post_date, coalesce(enter_date, '') AS enter_date, description, tx_guid, memo,
       coalesce(name, '') AS name, coalesce(account_type, '') AS account_type, code,
       coalesce(invoice_id, '') AS invoice_id,
       coalesce(customer_id, '') AS customer_id, coalesce(customer_name, '') AS customer_name,
       coalesce(vendor_id, '') AS vendor_id, coalesce(vendor_name, '') AS vendor_name,
       (value::DECIMAL(30, 0) * 0.000001)::TEXT AS value
FROM ledgers
WHERE mode = 'best'
