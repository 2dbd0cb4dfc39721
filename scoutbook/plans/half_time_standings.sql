-- half_time_standings: the expected result in DuckDB SQL over the raw tables; the tests compare the job with it.
WITH cur AS (
  SELECT * FROM match_results
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY received_at DESC) = 1
), s AS (
  SELECT match_id, league, season, 'home' AS side, lower(regexp_replace(home_team, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS team,
         home_goals AS goals_for, away_goals AS goals_against, home_shots AS shots,
         home_on_target AS on_target, home_fouls AS fouls, home_yellows AS yellows,
         CASE upper(regexp_replace(half_time_result, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) WHEN 'H' THEN 3 WHEN 'D' THEN 1 WHEN 'A' THEN 0 END AS ht_points
  FROM cur
  UNION ALL
  SELECT match_id, league, season, 'away', lower(regexp_replace(away_team, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')),
         away_goals, home_goals, away_shots, away_on_target, away_fouls, away_yellows,
         CASE upper(regexp_replace(half_time_result, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) WHEN 'A' THEN 3 WHEN 'D' THEN 1 WHEN 'H' THEN 0 END
  FROM cur
)
SELECT league, season, CAST(rnk AS INTEGER) AS rank, team, points FROM (
  SELECT league, season, team, CAST(sum(coalesce(ht_points, 0)) AS BIGINT) AS points,
         row_number() OVER (PARTITION BY league, season ORDER BY sum(coalesce(ht_points, 0)) DESC, team) AS rnk
  FROM s GROUP BY league, season, team)
WHERE rnk <= 4
