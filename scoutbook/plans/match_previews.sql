-- match_previews: the expected result in DuckDB SQL over the raw tables; the tests compare the job with it.
WITH cur AS (SELECT * FROM match_results QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY received_at DESC) = 1),
m AS (
  SELECT match_id, league, season, match_date, home_goals AS hg, away_goals AS ag,
         lower(regexp_replace(home_team, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS h,
         lower(regexp_replace(away_team, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS a
  FROM cur
), games AS (
  SELECT * FROM m WHERE h IS DISTINCT FROM a
), sides AS (
  SELECT match_id, league, match_date, h AS team, sign(hg - ag) AS lead FROM games WHERE hg IS NOT NULL AND ag IS NOT NULL
  UNION ALL
  SELECT match_id, league, match_date, a, sign(ag - hg) FROM games WHERE hg IS NOT NULL AND ag IS NOT NULL
), past AS (
  SELECT g.match_id, s.team, s.match_date,
         CASE s.lead WHEN 1 THEN 3 WHEN 0 THEN 1 ELSE 0 END AS points,
         row_number() OVER (PARTITION BY g.match_id, s.team ORDER BY s.match_date DESC, s.match_id DESC) AS back
  FROM games g JOIN sides s ON s.league = g.league AND s.match_date < g.match_date AND s.team IN (g.h, g.a)
), form AS (
  SELECT match_id, team, sum(points) FILTER (back <= 5) AS points, max(match_date) AS last FROM past GROUP BY ALL
), met AS (
  SELECT g.match_id, count(*) AS n,
         count(*) FILTER ((e.h = g.h AND e.hg > e.ag) OR (e.a = g.h AND e.ag > e.hg)) AS hw,
         count(*) FILTER ((e.h = g.a AND e.hg > e.ag) OR (e.a = g.a AND e.ag > e.hg)) AS aw
  FROM games g JOIN games e ON e.league = g.league AND e.match_date < g.match_date
   AND ((e.h = g.h AND e.a = g.a) OR (e.h = g.a AND e.a = g.h)) AND e.hg IS NOT NULL AND e.ag IS NOT NULL
  GROUP BY ALL
)
SELECT g.match_id, league, season, match_date, g.h, g.a, coalesce(fh.points, 0), coalesce(fa.points, 0),
       (epoch_us(match_date) - epoch_us(fh.last)) // 86400000000, (epoch_us(match_date) - epoch_us(fa.last)) // 86400000000,
       coalesce(n, 0), coalesce(hw, 0), coalesce(aw, 0)
FROM games g LEFT JOIN form fh ON fh.match_id = g.match_id AND fh.team = g.h
LEFT JOIN form fa ON fa.match_id = g.match_id AND fa.team = g.a
LEFT JOIN met ON met.match_id = g.match_id
