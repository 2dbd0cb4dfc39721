-- standings_corrections: the expected result in DuckDB SQL over the raw tables; the tests compare the job with it.
WITH r AS (
  SELECT *, received_at <= max(match_date) OVER (PARTITION BY league, season) + INTERVAL 7 DAY AS in_time FROM match_results
), v AS (
  SELECT 'old' AS t, * FROM (SELECT * FROM r WHERE in_time QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY received_at DESC) = 1)
  UNION ALL
  SELECT 'new' AS t, * FROM (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY received_at DESC) = 1)
), s AS (
  SELECT t, match_id, league, season, lower(regexp_replace(home_team, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS team,
         home_goals AS gf, away_goals AS ga, home_goals, away_goals FROM v WHERE home_goals IS NOT NULL AND away_goals IS NOT NULL
  UNION ALL
  SELECT t, match_id, league, season, lower(regexp_replace(away_team, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')),
         away_goals, home_goals, home_goals, away_goals FROM v WHERE home_goals IS NOT NULL AND away_goals IS NOT NULL
), e AS (
  SELECT t, league, season, team, sum(CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END) AS points,
         sum(gf - ga) AS diff, sum(gf) AS gf FROM s GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY t, league, season ORDER BY points DESC, diff DESC, gf DESC, team) AS place FROM e
), o AS (SELECT * FROM ranked WHERE t = 'old'), w AS (SELECT * FROM ranked WHERE t = 'new'),
once AS (
  -- matches that one table alone counts, or counts with other goals
  SELECT league, season, team, count(DISTINCT match_id) AS n FROM (
    SELECT league, season, team, match_id, home_goals, away_goals FROM s GROUP BY ALL HAVING count(DISTINCT t) = 1
  ) GROUP BY ALL
)
SELECT league, season, team, o.points, w.points, o.diff, w.diff, o.place, w.place, coalesce(once.n, 0)
FROM o FULL JOIN w USING (league, season, team) LEFT JOIN once USING (league, season, team)
WHERE (o.points, o.diff, o.place) IS DISTINCT FROM (w.points, w.diff, w.place)
