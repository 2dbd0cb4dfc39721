-- match_results_validation_report: the expected result in DuckDB SQL over the raw tables; the tests compare the job with it.
WITH cur AS (
  SELECT * FROM match_results
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY received_at DESC) = 1),
c AS (SELECT cur.*, (home_goals IS NULL OR away_goals IS NULL) AS missing_score,
         (coalesce(home_goals < 0, false) OR coalesce(away_goals < 0, false) OR coalesce(home_shots < 0, false) OR coalesce(away_shots < 0, false) OR coalesce(home_on_target < 0, false) OR coalesce(away_on_target < 0, false) OR coalesce(home_fouls < 0, false) OR coalesce(away_fouls < 0, false) OR coalesce(home_yellows < 0, false) OR coalesce(away_yellows < 0, false) OR coalesce(home_reds < 0, false) OR coalesce(away_reds < 0, false)) AS negative_count,
         (coalesce(home_on_target > home_shots, false) OR coalesce(away_on_target > away_shots, false)) AS on_target_above_shots,
         coalesce(upper(regexp_replace(half_time_result, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) NOT IN ('H', 'D', 'A'), false) AS bad_half_time,
         coalesce(lower(regexp_replace(home_team, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = lower(regexp_replace(away_team, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), false) AS same_team,
         coalesce(received_at > match_date + INTERVAL 7 DAY, false) AS late
      FROM cur),
r AS (
  SELECT league, season, 'missing_score' AS rule, match_id FROM c WHERE missing_score
  UNION ALL SELECT league, season, 'negative_count', match_id FROM c WHERE negative_count
  UNION ALL SELECT league, season, 'on_target_above_shots', match_id FROM c WHERE on_target_above_shots
  UNION ALL SELECT league, season, 'bad_half_time', match_id FROM c WHERE bad_half_time
  UNION ALL SELECT league, season, 'same_team', match_id FROM c WHERE same_team
  UNION ALL SELECT league, season, 'late', match_id FROM c WHERE late)
SELECT r.league, r.season, r.rule, count(DISTINCT r.match_id) AS matches, count(DISTINCT m.received_at) AS versions
FROM r JOIN match_results m ON m.match_id = r.match_id GROUP BY r.league, r.season, r.rule
