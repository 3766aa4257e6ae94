-- uses: scored_band_table AS band_table, panels
SELECT * FROM panels
