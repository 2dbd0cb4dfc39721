-- match_sheet_reconciliation: the expected result in DuckDB SQL over the raw tables; the tests compare the job with it.
WITH cur AS (SELECT * FROM match_results QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY received_at DESC) = 1),
l AS (
  SELECT match_id, sheet_file, row_no, nullif(lower(regexp_replace(team, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS team
  FROM (SELECT * FROM match_sheets QUALIFY row_number() OVER (PARTITION BY sheet_file, row_no ORDER BY loaded_at) = 1)
), s AS (
  SELECT match_id, count(DISTINCT sheet_file) AS sheets,
         count(*) FILTER (row_no BETWEEN 0 AND 13) AS home_lines, count(*) FILTER (row_no BETWEEN 14 AND 27) AS away_lines,
         list(DISTINCT team) FILTER (row_no BETWEEN 0 AND 13 AND team IS NOT NULL) AS home_names,
         list(DISTINCT team) FILTER (row_no BETWEEN 14 AND 27 AND team IS NOT NULL) AS away_names
  FROM l GROUP BY ALL
)
SELECT match_id, cur.match_id IS NOT NULL, league, season, match_date, coalesce(sheets, 0), coalesce(home_lines, 0), coalesce(away_lines, 0),
       home_names = [lower(regexp_replace(home_team, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))],
       away_names = [lower(regexp_replace(away_team, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))]
FROM cur FULL JOIN s USING (match_id)
