-- season_progress: the expected result in DuckDB SQL over the raw tables; the tests compare the job with it.
WITH cur AS (
  SELECT * FROM match_results
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY received_at DESC) = 1
), s AS (
  SELECT match_id, match_date, league, season, 'home' AS side, lower(regexp_replace(home_team, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS team,
         home_goals AS goals_for, away_goals AS goals_against, home_shots AS shots,
         home_on_target AS on_target, home_fouls AS fouls, home_yellows AS yellows,
         CASE upper(regexp_replace(half_time_result, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) WHEN 'H' THEN 3 WHEN 'D' THEN 1 WHEN 'A' THEN 0 END AS ht_points
  FROM cur
  UNION ALL
  SELECT match_id, match_date, league, season, 'away', lower(regexp_replace(away_team, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')),
         away_goals, home_goals, away_shots, away_on_target, away_fouls, away_yellows,
         CASE upper(regexp_replace(half_time_result, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) WHEN 'A' THEN 3 WHEN 'D' THEN 1 WHEN 'H' THEN 0 END
  FROM cur
)
, n AS (
  SELECT *, row_number() OVER (PARTITION BY league, season, team ORDER BY match_date NULLS FIRST, match_id, side DESC) AS match_no
  FROM s WHERE goals_for IS NOT NULL AND goals_against IS NOT NULL
), t AS (
  SELECT a.league, a.season, a.team, a.match_no, a.match_id,
         sum(CASE WHEN b.goals_for > b.goals_against THEN 3 WHEN b.goals_for = b.goals_against THEN 1 ELSE 0 END) AS points,
         sum(b.goals_for) AS goals_for, sum(b.goals_for - b.goals_against) AS goal_diff
  FROM n a JOIN n b ON a.league IS NOT DISTINCT FROM b.league AND a.season IS NOT DISTINCT FROM b.season
                   AND a.team IS NOT DISTINCT FROM b.team AND b.match_no <= a.match_no
  GROUP BY ALL)
SELECT league, season, team, match_no, match_id, points, goals_for, goal_diff,
       row_number() OVER (PARTITION BY league, season, match_no
                          ORDER BY points DESC, goal_diff DESC, goals_for DESC, team NULLS FIRST) AS position
FROM t
