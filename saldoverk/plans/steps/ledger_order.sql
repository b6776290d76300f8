-- uses: reported_postings
SELECT book_id, tx_guid, split_guid,
       row_number() OVER (
           PARTITION BY book_id ORDER BY regexp_replace(raw_post_date, '[^0-9]', '', 'g'), tx_guid, split_guid
       ) AS row_no
FROM reported_postings
