-- load_match_sheets: the expected result in DuckDB SQL over the raw tables; the tests compare the job with it.
WITH hd AS (
  SELECT file_name,
         list_transform(generate_series(1, len(string_split(line, ';'))),
           lambda i: CASE WHEN i = 1 AND string_split(line, ';')[i] = '' THEN 'Equipo'
                     WHEN i = 4 AND string_split(line, ';')[i] = '' THEN 'Nombre jugador'
                     ELSE string_split(line, ';')[i] END) AS h
  FROM sheet_lines WHERE line_no = 0),
d AS (SELECT file_name, line_no, string_split(line, ';') AS f FROM sheet_lines WHERE line_no > 0)
SELECT d.file_name AS sheet_file, CAST(line_no - 1 AS INTEGER) AS row_no,
       CASE WHEN coalesce(list_position(h, 'Equipo'), 0) > 0 THEN nullif(f[list_position(h, 'Equipo')], '') END AS team, CASE WHEN coalesce(list_position(h, 'Nombre jugador'), 0) > 0 THEN nullif(f[list_position(h, 'Nombre jugador')], '') END AS player, CASE WHEN coalesce(list_position(h, 'Tiempo en juego'), 0) > 0 THEN nullif(f[list_position(h, 'Tiempo en juego')], '') END AS minutes_text,
       CASE WHEN regexp_matches(regexp_replace(CASE WHEN coalesce(list_position(h, 'Pases'), 0) > 0 THEN nullif(f[list_position(h, 'Pases')], '') END, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace(CASE WHEN coalesce(list_position(h, 'Pases'), 0) > 0 THEN nullif(f[list_position(h, 'Pases')], '') END, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS INTEGER) END AS passes, CASE WHEN coalesce(list_position(h, '% efectividad'), 0) > 0 THEN nullif(f[list_position(h, '% efectividad')], '') END AS accuracy_text,
       CASE WHEN regexp_matches(regexp_replace(CASE WHEN coalesce(list_position(h, 'Pelotas recuperadas '), 0) > 0 THEN nullif(f[list_position(h, 'Pelotas recuperadas ')], '') END, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace(CASE WHEN coalesce(list_position(h, 'Pelotas recuperadas '), 0) > 0 THEN nullif(f[list_position(h, 'Pelotas recuperadas ')], '') END, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS INTEGER) END AS recoveries
FROM d JOIN hd USING (file_name)
