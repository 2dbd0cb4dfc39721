-- season_team_report: the expected result in DuckDB SQL over the raw tables; the tests compare the job with it.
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
, a AS (
  SELECT league, season, team, count(*) AS matches,
         sum(CASE WHEN side = 'home' THEN on_target END) AS hot, sum(CASE WHEN side = 'home' THEN shots END) AS hs,
         sum(CASE WHEN side = 'away' THEN on_target END) AS aot, sum(CASE WHEN side = 'away' THEN shots END) AS ash,
         sum(coalesce(fouls, 0)) AS f, sum(coalesce(yellows, 0)) AS y,
         count(*) FILTER (WHERE goals_against = 0) AS cs,
         sum(coalesce(ht_points, 0)) AS pts
  FROM s GROUP BY league, season, team)
SELECT league, season, team, CAST(matches AS BIGINT) AS matches,
       CASE WHEN (hs) <> 0 THEN sign(100 * hot) * sign(hs) * CAST((2 * abs(CAST(100 * hot AS HUGEINT)) * 100 + abs(hs)) // (2 * abs(hs)) AS DOUBLE) / 100 END AS home_accuracy, CASE WHEN (ash) <> 0 THEN sign(100 * aot) * sign(ash) * CAST((2 * abs(CAST(100 * aot AS HUGEINT)) * 100 + abs(ash)) // (2 * abs(ash)) AS DOUBLE) / 100 END AS away_accuracy,
       CASE WHEN (y) <> 0 THEN sign(f) * sign(y) * CAST((2 * abs(CAST(f AS HUGEINT)) * 100 + abs(y)) // (2 * abs(y)) AS DOUBLE) / 100 END AS fouls_per_card, CAST(cs AS BIGINT) AS clean_sheets, CAST(pts AS BIGINT) AS ht_points,
       CAST(row_number() OVER (PARTITION BY league, season ORDER BY pts DESC, team) AS INTEGER) AS ht_rank
FROM a
