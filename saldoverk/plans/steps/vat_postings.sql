-- uses: through_year_end
SELECT * FROM through_year_end WHERE code IN (1650, 2611, 2612, 2614, 2641, 2645, 2650)
