-- uses: band_table, panels
SELECT * FROM panels
