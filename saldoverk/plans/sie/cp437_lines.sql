-- uses: sie_document
-- Every document line with the byte of each of its characters, null where code page 437 has none.
SELECT *, [
    if(unicode(letter) < 128, unicode(letter), 127 + nullif(strpos(
        -- The characters of the bytes 128 to 255.
        'ÇüéâäàåçêëèïîìÄÅÉæÆôöòûùÿÖÜ¢£¥₧ƒáíóúñÑªº¿⌐¬½¼¡«»░▒▓│┤╡╢╖╕╣║╗╝╜╛┐'
        || '└┴┬├─┼╞╟╚╔╩╦╠═╬╧╨╤╥╙╘╒╓╫╪┘┌█▄▌▐▀αßΓπΣσµτΦΘΩδ∞φε∩≡±≥≤⌠⌡÷≈°∙·√ⁿ²■' || chr(160), letter), 0))
    FOR letter IN letters
] AS bytes
FROM (SELECT *, regexp_extract_all(line, '(?s).') AS letters FROM sie_document)
