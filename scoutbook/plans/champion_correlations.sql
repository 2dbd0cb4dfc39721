-- champion_correlations: the expected result in DuckDB SQL over the raw tables; the tests compare the job with it.
WITH t AS (
  SELECT driver_id, name,
    CAST(trunc(CASE WHEN regexp_matches(replace(regexp_replace(races, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(replace(regexp_replace(races, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.') AS DOUBLE) END) AS INTEGER) AS races,
    CAST(trunc(CASE WHEN regexp_matches(replace(regexp_replace(seasons, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(replace(regexp_replace(seasons, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.') AS DOUBLE) END) AS INTEGER) AS seasons,
    CASE WHEN regexp_matches(replace(regexp_replace(avg_grid, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(replace(regexp_replace(avg_grid, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS avg_grid,
    CASE WHEN regexp_matches(replace(regexp_replace(avg_finish, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(replace(regexp_replace(avg_finish, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS avg_finish,
    CASE WHEN regexp_matches(replace(regexp_replace(avg_gain, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(replace(regexp_replace(avg_gain, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS avg_gain,
    CASE WHEN regexp_matches(replace(regexp_replace(win_pct, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(replace(regexp_replace(win_pct, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS win_pct,
    CASE WHEN regexp_matches(replace(regexp_replace(pole_pct, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(replace(regexp_replace(pole_pct, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS pole_pct,
    CASE WHEN regexp_matches(replace(regexp_replace(podium_pct, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(replace(regexp_replace(podium_pct, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS podium_pct,
    CASE WHEN regexp_matches(replace(regexp_replace(fastest_lap_pct, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(replace(regexp_replace(fastest_lap_pct, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS fastest_lap_pct,
    CASE WHEN regexp_matches(replace(regexp_replace(dnf_pct, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(replace(regexp_replace(dnf_pct, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS dnf_pct,
    CAST(trunc(CASE WHEN regexp_matches(replace(regexp_replace(wins, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(replace(regexp_replace(wins, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.') AS DOUBLE) END) AS INTEGER) AS wins,
    CAST(trunc(CASE WHEN regexp_matches(replace(regexp_replace(poles, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(replace(regexp_replace(poles, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.') AS DOUBLE) END) AS INTEGER) AS poles,
    CAST(trunc(CASE WHEN regexp_matches(replace(regexp_replace(podiums, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(replace(regexp_replace(podiums, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.') AS DOUBLE) END) AS INTEGER) AS podiums,
    CAST(trunc(CASE WHEN regexp_matches(replace(regexp_replace(fastest_laps, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(replace(regexp_replace(fastest_laps, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.') AS DOUBLE) END) AS INTEGER) AS fastest_laps,
    CAST(trunc(CASE WHEN regexp_matches(replace(regexp_replace(dnfs, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(replace(regexp_replace(dnfs, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.') AS DOUBLE) END) AS INTEGER) AS dnfs,
    CAST(trunc(CASE WHEN regexp_matches(replace(regexp_replace(laps, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(replace(regexp_replace(laps, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.') AS DOUBLE) END) AS INTEGER) AS laps,
    CAST(trunc(CASE WHEN regexp_matches(replace(regexp_replace(laps_led, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(replace(regexp_replace(laps_led, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.') AS DOUBLE) END) AS INTEGER) AS laps_led,
    CAST(trunc(CASE WHEN regexp_matches(replace(regexp_replace(debut, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(replace(regexp_replace(debut, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.') AS DOUBLE) END) AS INTEGER) AS debut,
    CAST(trunc(CASE WHEN regexp_matches(replace(regexp_replace(retired, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(replace(regexp_replace(retired, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.') AS DOUBLE) END) AS INTEGER) AS retired,
    CAST(trunc(CASE WHEN regexp_matches(replace(regexp_replace(champion, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(replace(regexp_replace(champion, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.') AS DOUBLE) END) AS INTEGER) AS champion,
    CAST(trunc(CASE WHEN regexp_matches(replace(regexp_replace(best_car, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(replace(regexp_replace(best_car, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.') AS DOUBLE) END) AS INTEGER) AS best_car,
    CASE WHEN regexp_matches(replace(regexp_replace(best_car_pct, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(replace(regexp_replace(best_car_pct, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS best_car_pct,
    CASE WHEN regexp_matches(replace(regexp_replace(points_per_race, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(replace(regexp_replace(points_per_race, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS points_per_race,
    CAST(trunc(CASE WHEN regexp_matches(replace(regexp_replace(mate_wins, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(replace(regexp_replace(mate_wins, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.') AS DOUBLE) END) AS INTEGER) AS mate_wins,
    CAST(trunc(CASE WHEN regexp_matches(replace(regexp_replace(mate_losses, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(replace(regexp_replace(mate_losses, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.') AS DOUBLE) END) AS INTEGER) AS mate_losses,
    CASE WHEN regexp_matches(replace(regexp_replace(mate_pct, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(replace(regexp_replace(mate_pct, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS mate_pct,
    CAST(trunc(CASE WHEN regexp_matches(replace(regexp_replace(titles, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(replace(regexp_replace(titles, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.') AS DOUBLE) END) AS INTEGER) AS titles,
    CAST(trunc(CASE WHEN regexp_matches(replace(regexp_replace(points, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(replace(regexp_replace(points, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '.') AS DOUBLE) END) AS INTEGER) AS points
  FROM (SELECT * FROM driver_careers QUALIFY row_number() OVER (PARTITION BY driver_id) = 1))
SELECT * FROM (SELECT 'races' AS "column", CASE WHEN regr_count(champion, races) >= 2 AND regr_sxx(champion, races) > 0 AND regr_syy(champion, races) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(champion, races) / sqrt(regr_sxx(champion, races) * regr_syy(champion, races)))) END AS r FROM t
  UNION ALL SELECT 'seasons' AS "column", CASE WHEN regr_count(champion, seasons) >= 2 AND regr_sxx(champion, seasons) > 0 AND regr_syy(champion, seasons) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(champion, seasons) / sqrt(regr_sxx(champion, seasons) * regr_syy(champion, seasons)))) END AS r FROM t
  UNION ALL SELECT 'avg_grid' AS "column", CASE WHEN regr_count(champion, avg_grid) >= 2 AND regr_sxx(champion, avg_grid) > 0 AND regr_syy(champion, avg_grid) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(champion, avg_grid) / sqrt(regr_sxx(champion, avg_grid) * regr_syy(champion, avg_grid)))) END AS r FROM t
  UNION ALL SELECT 'avg_finish' AS "column", CASE WHEN regr_count(champion, avg_finish) >= 2 AND regr_sxx(champion, avg_finish) > 0 AND regr_syy(champion, avg_finish) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(champion, avg_finish) / sqrt(regr_sxx(champion, avg_finish) * regr_syy(champion, avg_finish)))) END AS r FROM t
  UNION ALL SELECT 'avg_gain' AS "column", CASE WHEN regr_count(champion, avg_gain) >= 2 AND regr_sxx(champion, avg_gain) > 0 AND regr_syy(champion, avg_gain) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(champion, avg_gain) / sqrt(regr_sxx(champion, avg_gain) * regr_syy(champion, avg_gain)))) END AS r FROM t
  UNION ALL SELECT 'win_pct' AS "column", CASE WHEN regr_count(champion, win_pct) >= 2 AND regr_sxx(champion, win_pct) > 0 AND regr_syy(champion, win_pct) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(champion, win_pct) / sqrt(regr_sxx(champion, win_pct) * regr_syy(champion, win_pct)))) END AS r FROM t
  UNION ALL SELECT 'pole_pct' AS "column", CASE WHEN regr_count(champion, pole_pct) >= 2 AND regr_sxx(champion, pole_pct) > 0 AND regr_syy(champion, pole_pct) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(champion, pole_pct) / sqrt(regr_sxx(champion, pole_pct) * regr_syy(champion, pole_pct)))) END AS r FROM t
  UNION ALL SELECT 'podium_pct' AS "column", CASE WHEN regr_count(champion, podium_pct) >= 2 AND regr_sxx(champion, podium_pct) > 0 AND regr_syy(champion, podium_pct) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(champion, podium_pct) / sqrt(regr_sxx(champion, podium_pct) * regr_syy(champion, podium_pct)))) END AS r FROM t
  UNION ALL SELECT 'fastest_lap_pct' AS "column", CASE WHEN regr_count(champion, fastest_lap_pct) >= 2 AND regr_sxx(champion, fastest_lap_pct) > 0 AND regr_syy(champion, fastest_lap_pct) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(champion, fastest_lap_pct) / sqrt(regr_sxx(champion, fastest_lap_pct) * regr_syy(champion, fastest_lap_pct)))) END AS r FROM t
  UNION ALL SELECT 'dnf_pct' AS "column", CASE WHEN regr_count(champion, dnf_pct) >= 2 AND regr_sxx(champion, dnf_pct) > 0 AND regr_syy(champion, dnf_pct) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(champion, dnf_pct) / sqrt(regr_sxx(champion, dnf_pct) * regr_syy(champion, dnf_pct)))) END AS r FROM t
  UNION ALL SELECT 'wins' AS "column", CASE WHEN regr_count(champion, wins) >= 2 AND regr_sxx(champion, wins) > 0 AND regr_syy(champion, wins) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(champion, wins) / sqrt(regr_sxx(champion, wins) * regr_syy(champion, wins)))) END AS r FROM t
  UNION ALL SELECT 'poles' AS "column", CASE WHEN regr_count(champion, poles) >= 2 AND regr_sxx(champion, poles) > 0 AND regr_syy(champion, poles) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(champion, poles) / sqrt(regr_sxx(champion, poles) * regr_syy(champion, poles)))) END AS r FROM t
  UNION ALL SELECT 'podiums' AS "column", CASE WHEN regr_count(champion, podiums) >= 2 AND regr_sxx(champion, podiums) > 0 AND regr_syy(champion, podiums) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(champion, podiums) / sqrt(regr_sxx(champion, podiums) * regr_syy(champion, podiums)))) END AS r FROM t
  UNION ALL SELECT 'fastest_laps' AS "column", CASE WHEN regr_count(champion, fastest_laps) >= 2 AND regr_sxx(champion, fastest_laps) > 0 AND regr_syy(champion, fastest_laps) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(champion, fastest_laps) / sqrt(regr_sxx(champion, fastest_laps) * regr_syy(champion, fastest_laps)))) END AS r FROM t
  UNION ALL SELECT 'dnfs' AS "column", CASE WHEN regr_count(champion, dnfs) >= 2 AND regr_sxx(champion, dnfs) > 0 AND regr_syy(champion, dnfs) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(champion, dnfs) / sqrt(regr_sxx(champion, dnfs) * regr_syy(champion, dnfs)))) END AS r FROM t
  UNION ALL SELECT 'laps' AS "column", CASE WHEN regr_count(champion, laps) >= 2 AND regr_sxx(champion, laps) > 0 AND regr_syy(champion, laps) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(champion, laps) / sqrt(regr_sxx(champion, laps) * regr_syy(champion, laps)))) END AS r FROM t
  UNION ALL SELECT 'laps_led' AS "column", CASE WHEN regr_count(champion, laps_led) >= 2 AND regr_sxx(champion, laps_led) > 0 AND regr_syy(champion, laps_led) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(champion, laps_led) / sqrt(regr_sxx(champion, laps_led) * regr_syy(champion, laps_led)))) END AS r FROM t
  UNION ALL SELECT 'debut' AS "column", CASE WHEN regr_count(champion, debut) >= 2 AND regr_sxx(champion, debut) > 0 AND regr_syy(champion, debut) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(champion, debut) / sqrt(regr_sxx(champion, debut) * regr_syy(champion, debut)))) END AS r FROM t
  UNION ALL SELECT 'retired' AS "column", CASE WHEN regr_count(champion, retired) >= 2 AND regr_sxx(champion, retired) > 0 AND regr_syy(champion, retired) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(champion, retired) / sqrt(regr_sxx(champion, retired) * regr_syy(champion, retired)))) END AS r FROM t
  UNION ALL SELECT 'champion' AS "column", CASE WHEN regr_count(champion, champion) >= 2 AND regr_sxx(champion, champion) > 0 THEN 1.0 END AS r FROM t
  UNION ALL SELECT 'best_car' AS "column", CASE WHEN regr_count(champion, best_car) >= 2 AND regr_sxx(champion, best_car) > 0 AND regr_syy(champion, best_car) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(champion, best_car) / sqrt(regr_sxx(champion, best_car) * regr_syy(champion, best_car)))) END AS r FROM t
  UNION ALL SELECT 'best_car_pct' AS "column", CASE WHEN regr_count(champion, best_car_pct) >= 2 AND regr_sxx(champion, best_car_pct) > 0 AND regr_syy(champion, best_car_pct) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(champion, best_car_pct) / sqrt(regr_sxx(champion, best_car_pct) * regr_syy(champion, best_car_pct)))) END AS r FROM t
  UNION ALL SELECT 'points_per_race' AS "column", CASE WHEN regr_count(champion, points_per_race) >= 2 AND regr_sxx(champion, points_per_race) > 0 AND regr_syy(champion, points_per_race) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(champion, points_per_race) / sqrt(regr_sxx(champion, points_per_race) * regr_syy(champion, points_per_race)))) END AS r FROM t
  UNION ALL SELECT 'mate_wins' AS "column", CASE WHEN regr_count(champion, mate_wins) >= 2 AND regr_sxx(champion, mate_wins) > 0 AND regr_syy(champion, mate_wins) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(champion, mate_wins) / sqrt(regr_sxx(champion, mate_wins) * regr_syy(champion, mate_wins)))) END AS r FROM t
  UNION ALL SELECT 'mate_losses' AS "column", CASE WHEN regr_count(champion, mate_losses) >= 2 AND regr_sxx(champion, mate_losses) > 0 AND regr_syy(champion, mate_losses) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(champion, mate_losses) / sqrt(regr_sxx(champion, mate_losses) * regr_syy(champion, mate_losses)))) END AS r FROM t
  UNION ALL SELECT 'mate_pct' AS "column", CASE WHEN regr_count(champion, mate_pct) >= 2 AND regr_sxx(champion, mate_pct) > 0 AND regr_syy(champion, mate_pct) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(champion, mate_pct) / sqrt(regr_sxx(champion, mate_pct) * regr_syy(champion, mate_pct)))) END AS r FROM t
  UNION ALL SELECT 'titles' AS "column", CASE WHEN regr_count(champion, titles) >= 2 AND regr_sxx(champion, titles) > 0 AND regr_syy(champion, titles) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(champion, titles) / sqrt(regr_sxx(champion, titles) * regr_syy(champion, titles)))) END AS r FROM t
  UNION ALL SELECT 'points' AS "column", CASE WHEN regr_count(champion, points) >= 2 AND regr_sxx(champion, points) > 0 AND regr_syy(champion, points) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(champion, points) / sqrt(regr_sxx(champion, points) * regr_syy(champion, points)))) END AS r FROM t)
