-- player_season_profile: the expected result in DuckDB SQL over the raw tables; the tests compare the job with it.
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
s AS (
  SELECT league, season, team, player,
         CAST(count(*) FILTER (WHERE minutes > 0) AS BIGINT) AS played,
         CAST(sum(minutes) AS BIGINT) AS total_minutes,
         sum(coalesce(passes, 0)) AS sp, sum(coalesce(accuracy, 0)) AS sa, sum(coalesce(recoveries, 0)) AS sr
  FROM c GROUP BY league, season, team, player),
i AS (
  SELECT *, CASE WHEN played > 0 THEN sign((1500 * total_minutes + 4500 * (CASE WHEN (played) <> 0 THEN sign(sp) * sign(played) * ((2 * abs(CAST(sp AS HUGEINT)) * 1 + abs(played)) // (2 * abs(played))) END) + 200 * (CASE WHEN (played) <> 0 THEN sign(sa) * sign(played) * ((2 * abs(CAST(sa AS HUGEINT)) * 10 + abs(played)) // (2 * abs(played))) END) + 2000 * (CASE WHEN (played) <> 0 THEN sign(sr) * sign(played) * ((2 * abs(CAST(sr AS HUGEINT)) * 1 + abs(played)) // (2 * abs(played))) END))) * sign(10000) * CAST((2 * abs(CAST((1500 * total_minutes + 4500 * (CASE WHEN (played) <> 0 THEN sign(sp) * sign(played) * ((2 * abs(CAST(sp AS HUGEINT)) * 1 + abs(played)) // (2 * abs(played))) END) + 200 * (CASE WHEN (played) <> 0 THEN sign(sa) * sign(played) * ((2 * abs(CAST(sa AS HUGEINT)) * 10 + abs(played)) // (2 * abs(played))) END) + 2000 * (CASE WHEN (played) <> 0 THEN sign(sr) * sign(played) * ((2 * abs(CAST(sr AS HUGEINT)) * 1 + abs(played)) // (2 * abs(played))) END)) AS HUGEINT)) * 10 + abs(10000)) // (2 * abs(10000)) AS DOUBLE) / 10 END AS influence
  FROM s),
p AS (
  SELECT * FROM squad_profiles
  QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY scraped_at DESC) = 1),
b AS (SELECT *, CASE WHEN regexp_matches(regexp_replace(substring(regexp_replace(translate(height_text, ',''', '..'), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 1, 4), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(substring(regexp_replace(translate(height_text, ',''', '..'), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 1, 4), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS height, CASE WHEN regexp_matches(CASE WHEN regexp_replace(weight_text, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> '' THEN string_split_regex(regexp_replace(weight_text, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')[1] END, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(CASE WHEN regexp_replace(weight_text, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> '' THEN string_split_regex(regexp_replace(weight_text, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')[1] END AS DOUBLE) END AS weight FROM p),
m AS (SELECT *, CASE WHEN height <> 0 THEN weight / (height * height) END AS bmi FROM b),
k AS (SELECT *, CASE WHEN bmi < 18.5 THEN 'delgadez' WHEN bmi < 25 THEN 'normal' WHEN bmi < 30 THEN 'sobrepeso'
                     WHEN bmi IS NOT NULL THEN 'obeso' END AS band FROM m), a AS (SELECT alias, position AS grp FROM position_aliases),
q AS (SELECT k.*, coalesce(a.grp, k.position_text) AS position FROM k LEFT JOIN a ON k.position_text = a.alias),
f AS (SELECT lower(regexp_replace(name, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS name, lower(regexp_replace(club, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS club, player_id, position, bmi, band FROM q),
u AS (
  SELECT * FROM f QUALIFY count(*) OVER (PARTITION BY name) = 1 OR count(*) OVER (PARTITION BY name, club) = 1),
v AS (SELECT u.*, (SELECT count(*) FROM f WHERE f.name = u.name) AS namesakes FROM u)
SELECT i.league, i.season, i.team, i.player, i.played, i.total_minutes, i.influence, v.player_id, v.position, v.bmi, v.band
FROM i LEFT JOIN v ON i.player = v.name AND (v.namesakes = 1 OR v.club = i.team)
