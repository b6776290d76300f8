-- uses: current_years
SELECT book_id, unnest([8, 9, 10]) AS dim, unnest(['#DIM 8 Kund', '#DIM 9 Leverantör', '#DIM 10 Faktura']) AS line
FROM current_years
