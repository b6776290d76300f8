-- uses: numbered_vouchers
SELECT book_id, tx_guid, if(late, 'added', 'moved') AS status,
       if(late, NULL, row_number() OVER (PARTITION BY book_id, late ORDER BY voucher_no)) AS old_no,
       voucher_no AS new_no
FROM numbered_vouchers
QUALIFY late OR old_no <> new_no
