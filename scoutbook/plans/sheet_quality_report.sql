-- sheet_quality_report: the expected result in DuckDB SQL over the raw tables; the tests compare the job with it.
WITH l AS (
  SELECT * FROM match_sheets
  QUALIFY row_number() OVER (PARTITION BY sheet_file, row_no ORDER BY loaded_at) = 1),
r AS (SELECT sheet_file, count(DISTINCT loaded_at) - 1 AS reloads FROM match_sheets GROUP BY sheet_file)
SELECT l.sheet_file, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE team IS NULL OR regexp_replace(team, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') AS BIGINT) AS null_team,
       CAST(count(*) FILTER (WHERE NOT coalesce(regexp_matches(regexp_replace(minutes_text, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[+-]?[0-9]+([.,][0-9]+)?$'), false)) AS BIGINT) AS bad_minutes,
       CAST(count(*) FILTER (WHERE NOT coalesce(regexp_matches(regexp_replace(accuracy_text, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[+-]?[0-9]+([.,][0-9]+)?%$'), false)) AS BIGINT) AS bad_accuracy,
       CAST(count(*) FILTER (WHERE lower(regexp_replace(player, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 'n.n.') AS BIGINT) AS unidentified,
       (count(*) = 28 AND min(row_no) = 0 AND max(row_no) = 27) AS complete,
       CAST(any_value(r.reloads) AS BIGINT) AS reloads
FROM l JOIN r USING (sheet_file)
GROUP BY l.sheet_file
