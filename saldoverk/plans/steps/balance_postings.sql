-- uses: through_year_end
SELECT * FROM through_year_end WHERE code < 3000
