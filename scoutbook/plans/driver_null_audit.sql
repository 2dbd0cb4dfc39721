-- driver_null_audit: the expected result in DuckDB SQL over the raw tables; the tests compare the job with it.
SELECT * FROM (SELECT 'driver_id' AS "column", 1 AS position, CAST(count(*) FILTER (WHERE driver_id IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS unreadable FROM driver_careers
  UNION ALL SELECT 'name' AS "column", 2 AS position, CAST(count(*) FILTER (WHERE name IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS unreadable FROM driver_careers
  UNION ALL SELECT 'races' AS "column", 3 AS position, CAST(count(*) FILTER (WHERE races IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE races IS NOT NULL AND NOT regexp_matches(replace(regexp_replace(races, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')) AS BIGINT) AS unreadable FROM driver_careers
  UNION ALL SELECT 'seasons' AS "column", 4 AS position, CAST(count(*) FILTER (WHERE seasons IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE seasons IS NOT NULL AND NOT regexp_matches(replace(regexp_replace(seasons, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')) AS BIGINT) AS unreadable FROM driver_careers
  UNION ALL SELECT 'avg_grid' AS "column", 5 AS position, CAST(count(*) FILTER (WHERE avg_grid IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE avg_grid IS NOT NULL AND NOT regexp_matches(replace(regexp_replace(avg_grid, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')) AS BIGINT) AS unreadable FROM driver_careers
  UNION ALL SELECT 'avg_finish' AS "column", 6 AS position, CAST(count(*) FILTER (WHERE avg_finish IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE avg_finish IS NOT NULL AND NOT regexp_matches(replace(regexp_replace(avg_finish, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')) AS BIGINT) AS unreadable FROM driver_careers
  UNION ALL SELECT 'avg_gain' AS "column", 7 AS position, CAST(count(*) FILTER (WHERE avg_gain IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE avg_gain IS NOT NULL AND NOT regexp_matches(replace(regexp_replace(avg_gain, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')) AS BIGINT) AS unreadable FROM driver_careers
  UNION ALL SELECT 'win_pct' AS "column", 8 AS position, CAST(count(*) FILTER (WHERE win_pct IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE win_pct IS NOT NULL AND NOT regexp_matches(replace(regexp_replace(win_pct, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')) AS BIGINT) AS unreadable FROM driver_careers
  UNION ALL SELECT 'pole_pct' AS "column", 9 AS position, CAST(count(*) FILTER (WHERE pole_pct IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE pole_pct IS NOT NULL AND NOT regexp_matches(replace(regexp_replace(pole_pct, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')) AS BIGINT) AS unreadable FROM driver_careers
  UNION ALL SELECT 'podium_pct' AS "column", 10 AS position, CAST(count(*) FILTER (WHERE podium_pct IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE podium_pct IS NOT NULL AND NOT regexp_matches(replace(regexp_replace(podium_pct, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')) AS BIGINT) AS unreadable FROM driver_careers
  UNION ALL SELECT 'fastest_lap_pct' AS "column", 11 AS position, CAST(count(*) FILTER (WHERE fastest_lap_pct IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE fastest_lap_pct IS NOT NULL AND NOT regexp_matches(replace(regexp_replace(fastest_lap_pct, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')) AS BIGINT) AS unreadable FROM driver_careers
  UNION ALL SELECT 'dnf_pct' AS "column", 12 AS position, CAST(count(*) FILTER (WHERE dnf_pct IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE dnf_pct IS NOT NULL AND NOT regexp_matches(replace(regexp_replace(dnf_pct, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')) AS BIGINT) AS unreadable FROM driver_careers
  UNION ALL SELECT 'wins' AS "column", 13 AS position, CAST(count(*) FILTER (WHERE wins IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE wins IS NOT NULL AND NOT regexp_matches(replace(regexp_replace(wins, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')) AS BIGINT) AS unreadable FROM driver_careers
  UNION ALL SELECT 'poles' AS "column", 14 AS position, CAST(count(*) FILTER (WHERE poles IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE poles IS NOT NULL AND NOT regexp_matches(replace(regexp_replace(poles, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')) AS BIGINT) AS unreadable FROM driver_careers
  UNION ALL SELECT 'podiums' AS "column", 15 AS position, CAST(count(*) FILTER (WHERE podiums IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE podiums IS NOT NULL AND NOT regexp_matches(replace(regexp_replace(podiums, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')) AS BIGINT) AS unreadable FROM driver_careers
  UNION ALL SELECT 'fastest_laps' AS "column", 16 AS position, CAST(count(*) FILTER (WHERE fastest_laps IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE fastest_laps IS NOT NULL AND NOT regexp_matches(replace(regexp_replace(fastest_laps, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')) AS BIGINT) AS unreadable FROM driver_careers
  UNION ALL SELECT 'dnfs' AS "column", 17 AS position, CAST(count(*) FILTER (WHERE dnfs IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE dnfs IS NOT NULL AND NOT regexp_matches(replace(regexp_replace(dnfs, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')) AS BIGINT) AS unreadable FROM driver_careers
  UNION ALL SELECT 'laps' AS "column", 18 AS position, CAST(count(*) FILTER (WHERE laps IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE laps IS NOT NULL AND NOT regexp_matches(replace(regexp_replace(laps, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')) AS BIGINT) AS unreadable FROM driver_careers
  UNION ALL SELECT 'laps_led' AS "column", 19 AS position, CAST(count(*) FILTER (WHERE laps_led IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE laps_led IS NOT NULL AND NOT regexp_matches(replace(regexp_replace(laps_led, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')) AS BIGINT) AS unreadable FROM driver_careers
  UNION ALL SELECT 'debut' AS "column", 20 AS position, CAST(count(*) FILTER (WHERE debut IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE debut IS NOT NULL AND NOT regexp_matches(replace(regexp_replace(debut, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')) AS BIGINT) AS unreadable FROM driver_careers
  UNION ALL SELECT 'retired' AS "column", 21 AS position, CAST(count(*) FILTER (WHERE retired IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE retired IS NOT NULL AND NOT regexp_matches(replace(regexp_replace(retired, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')) AS BIGINT) AS unreadable FROM driver_careers
  UNION ALL SELECT 'champion' AS "column", 22 AS position, CAST(count(*) FILTER (WHERE champion IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE champion IS NOT NULL AND NOT regexp_matches(replace(regexp_replace(champion, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')) AS BIGINT) AS unreadable FROM driver_careers
  UNION ALL SELECT 'best_car' AS "column", 23 AS position, CAST(count(*) FILTER (WHERE best_car IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE best_car IS NOT NULL AND NOT regexp_matches(replace(regexp_replace(best_car, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')) AS BIGINT) AS unreadable FROM driver_careers
  UNION ALL SELECT 'best_car_pct' AS "column", 24 AS position, CAST(count(*) FILTER (WHERE best_car_pct IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE best_car_pct IS NOT NULL AND NOT regexp_matches(replace(regexp_replace(best_car_pct, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')) AS BIGINT) AS unreadable FROM driver_careers
  UNION ALL SELECT 'points_per_race' AS "column", 25 AS position, CAST(count(*) FILTER (WHERE points_per_race IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE points_per_race IS NOT NULL AND NOT regexp_matches(replace(regexp_replace(points_per_race, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')) AS BIGINT) AS unreadable FROM driver_careers
  UNION ALL SELECT 'mate_wins' AS "column", 26 AS position, CAST(count(*) FILTER (WHERE mate_wins IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE mate_wins IS NOT NULL AND NOT regexp_matches(replace(regexp_replace(mate_wins, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')) AS BIGINT) AS unreadable FROM driver_careers
  UNION ALL SELECT 'mate_losses' AS "column", 27 AS position, CAST(count(*) FILTER (WHERE mate_losses IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE mate_losses IS NOT NULL AND NOT regexp_matches(replace(regexp_replace(mate_losses, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')) AS BIGINT) AS unreadable FROM driver_careers
  UNION ALL SELECT 'mate_pct' AS "column", 28 AS position, CAST(count(*) FILTER (WHERE mate_pct IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE mate_pct IS NOT NULL AND NOT regexp_matches(replace(regexp_replace(mate_pct, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')) AS BIGINT) AS unreadable FROM driver_careers
  UNION ALL SELECT 'titles' AS "column", 29 AS position, CAST(count(*) FILTER (WHERE titles IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE titles IS NOT NULL AND NOT regexp_matches(replace(regexp_replace(titles, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')) AS BIGINT) AS unreadable FROM driver_careers
  UNION ALL SELECT 'points' AS "column", 30 AS position, CAST(count(*) FILTER (WHERE points IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE points IS NOT NULL AND NOT regexp_matches(replace(regexp_replace(points, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')) AS BIGINT) AS unreadable FROM driver_careers)
