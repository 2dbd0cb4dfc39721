-- unmatched_player_candidates: the expected result in DuckDB SQL over the raw tables; the tests compare the job with it.
WITH w AS (SELECT '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+' AS blank),
p AS (
  SELECT DISTINCT lower(regexp_replace(player, '^' || blank || '|' || blank || '$', '', 'g')) AS player
  FROM match_sheets, w WHERE player IS NOT NULL),
n AS (
  SELECT DISTINCT lower(regexp_replace(name, '^' || blank || '|' || blank || '$', '', 'g')) AS profile_name
  FROM squad_profiles, w WHERE name IS NOT NULL),
u AS (
  SELECT player, strip_accents(regexp_replace(player, blank, ' ', 'g')) AS a
  FROM p, w WHERE player NOT IN (SELECT profile_name FROM n)),
m AS (SELECT profile_name, strip_accents(regexp_replace(profile_name, blank, ' ', 'g')) AS b FROM n, w),
f AS (
  SELECT player, profile_name, levenshtein(a, b) AS distance
  FROM u JOIN m ON length(b) BETWEEN length(a) - 1 AND length(a) + 1
  WHERE levenshtein(a, b) <= 1)
SELECT u.player, f.profile_name, CAST(f.distance AS INTEGER) AS distance
FROM u LEFT JOIN f ON u.player = f.player
