-- clean_sheet_lines: the expected result in DuckDB SQL over the raw tables; the tests compare the job with it.
WITH l AS (
  SELECT * FROM match_sheets
  QUALIFY row_number() OVER (PARTITION BY sheet_file, row_no ORDER BY loaded_at) = 1),
cur AS (
  SELECT * FROM match_results
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY received_at DESC) = 1)
SELECT *, CASE WHEN minutes > 0 THEN 1 ELSE 0 END AS played FROM (
SELECT l.sheet_file, l.row_no, l.match_id, cur.league, cur.season,
       lower(regexp_replace(CASE WHEN l.row_no < 14 THEN cur.home_team ELSE cur.away_team END, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS team,
       lower(regexp_replace(l.player, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS player,
       CASE WHEN regexp_matches(regexp_replace(l.minutes_text, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[+-]?[0-9]+([.,][0-9]+)?$') THEN TRY_CAST(regexp_extract(regexp_replace(l.minutes_text, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS minutes, l.passes,
       CASE WHEN regexp_matches(regexp_replace(l.accuracy_text, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[+-]?[0-9]+([.,][0-9]+)?%$') THEN TRY_CAST(regexp_extract(regexp_replace(l.accuracy_text, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS accuracy, l.recoveries
FROM l LEFT JOIN cur ON l.match_id = cur.match_id)
