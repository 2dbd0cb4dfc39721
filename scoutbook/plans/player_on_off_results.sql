-- player_on_off_results: the expected result in DuckDB SQL over the raw tables; the tests compare the job with it.
WITH l AS (
  SELECT * FROM match_sheets
  QUALIFY row_number() OVER (PARTITION BY sheet_file, row_no ORDER BY loaded_at) = 1),
cur AS (
  SELECT * FROM match_results
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY received_at DESC) = 1),
c AS (
SELECT l.sheet_file, l.row_no, l.match_id, cur.league, cur.season,
       lower(regexp_replace(CASE WHEN l.row_no < 14 THEN cur.home_team ELSE cur.away_team END, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS team,
       lower(regexp_replace(l.player, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS player,
       CASE WHEN regexp_matches(regexp_replace(l.minutes_text, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[+-]?[0-9]+([.,][0-9]+)?$') THEN TRY_CAST(regexp_extract(regexp_replace(l.minutes_text, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS minutes, l.passes,
       CASE WHEN regexp_matches(regexp_replace(l.accuracy_text, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[+-]?[0-9]+([.,][0-9]+)?%$') THEN TRY_CAST(regexp_extract(regexp_replace(l.accuracy_text, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS accuracy, l.recoveries
FROM l JOIN cur ON l.match_id = cur.match_id),
g AS (
  SELECT c.*, c.row_no < 14 AS home, (cur.home_goals - cur.away_goals) * CASE WHEN c.row_no < 14 THEN 1 ELSE -1 END AS diff
  FROM c JOIN cur USING (match_id) WHERE cur.home_goals IS NOT NULL AND cur.away_goals IS NOT NULL),
t AS (SELECT DISTINCT league, season, team, match_id, home, diff, CASE WHEN diff > 0 THEN 3 WHEN diff = 0 THEN 1 ELSE 0 END AS points FROM g),
w AS (SELECT DISTINCT league, season, team, player FROM g WHERE player IS NOT NULL),
o AS (SELECT DISTINCT team, player, match_id, home, true AS plays FROM g WHERE minutes > 0)
SELECT w.league, w.season, w.team, w.player, count(*) FILTER (WHERE plays) AS on_matches, count(*) FILTER (WHERE plays IS NULL) AS off_matches,
       avg(points) FILTER (WHERE plays) AS on_points, avg(points) FILTER (WHERE plays IS NULL) AS off_points,
       avg(diff) FILTER (WHERE plays) AS on_goal_diff, avg(diff) FILTER (WHERE plays IS NULL) AS off_goal_diff
FROM w JOIN t ON w.league IS NOT DISTINCT FROM t.league AND w.season IS NOT DISTINCT FROM t.season AND w.team IS NOT DISTINCT FROM t.team
LEFT JOIN o ON o.match_id = t.match_id AND o.home = t.home AND o.player = w.player
GROUP BY ALL
