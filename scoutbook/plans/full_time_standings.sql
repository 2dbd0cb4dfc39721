-- full_time_standings: the expected result in DuckDB SQL over the raw tables; the tests compare the job with it.
WITH cur AS (
  SELECT * FROM match_results
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY received_at DESC) = 1),
s AS (
  SELECT league, season, lower(regexp_replace(home_team, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS team, home_goals AS gf, away_goals AS ga,
         CASE upper(regexp_replace(full_time_result, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) WHEN 'H' THEN 3 WHEN 'D' THEN 1 WHEN 'A' THEN 0 END AS pts
  FROM cur
  UNION ALL
  SELECT league, season, lower(regexp_replace(away_team, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), away_goals, home_goals,
         CASE upper(regexp_replace(full_time_result, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) WHEN 'A' THEN 3 WHEN 'D' THEN 1 WHEN 'H' THEN 0 END
  FROM cur),
a AS (
  SELECT league, season, team, count(pts) AS played, count(*) FILTER (WHERE pts = 3) AS won,
         count(*) FILTER (WHERE pts = 1) AS drawn, count(*) FILTER (WHERE pts = 0) AS lost,
         coalesce(sum(gf), 0) AS goals_for, coalesce(sum(ga), 0) AS goals_against, coalesce(sum(pts), 0) AS points
  FROM s GROUP BY league, season, team)
SELECT league, season, team,
       CAST(row_number() OVER (PARTITION BY league, season
                               ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC, team) AS INTEGER) AS rank,
       CAST(played AS BIGINT) AS played, CAST(won AS BIGINT) AS won, CAST(drawn AS BIGINT) AS drawn,
       CAST(lost AS BIGINT) AS lost, CAST(goals_for AS BIGINT) AS goals_for, CAST(goals_against AS BIGINT) AS goals_against,
       CAST(goals_for - goals_against AS BIGINT) AS goal_difference, CAST(points AS BIGINT) AS points
FROM a
