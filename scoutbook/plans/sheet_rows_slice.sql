-- sheet_rows_slice: the expected result in DuckDB SQL over the raw tables; the tests compare the job with it.
SELECT match_id, sheet_file, row_no, team, shirt_number, role, player, minutes_text, passes,
       accuracy_text, recoveries, loaded_at
FROM match_sheets
WHERE row_no BETWEEN 14 AND 27
QUALIFY row_number() OVER (PARTITION BY sheet_file, row_no ORDER BY loaded_at) = 1
