-- uses: cp437_lines, cp437_audit
SELECT book_id, line_no, coalesce(array_to_string([printf('%02X', byte) FOR byte IN bytes], ''), '') AS bytes_hex
FROM cp437_lines ANTI JOIN cp437_audit USING (book_id)
