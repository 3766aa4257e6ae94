-- uses: csv_rows
SELECT *, [name FOR name IN ['ID', 'Start_Time', 'Start_Lat', 'Start_Lng', 'Severity'] IF NOT list_contains(header,
           name)]
              AS missing
FROM csv_rows
