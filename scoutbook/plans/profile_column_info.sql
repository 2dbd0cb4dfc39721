-- profile_column_info: the expected result in DuckDB SQL over the raw tables; the tests compare the job with it.
SELECT "column", CAST(position AS INTEGER) AS position, type, CAST(non_null AS BIGINT) AS non_null, CAST(rows AS BIGINT) AS rows FROM (VALUES
  ('player_id', 1, 'bigint'), ('name', 2, 'string'), ('club', 3, 'string'), ('position_text', 4, 'string'),
  ('height_text', 5, 'string'), ('weight_text', 6, 'string'), ('debut_text', 7, 'string'),
  ('sport_debut_text', 8, 'string'), ('goals_text', 9, 'string'), ('scraped_at', 10, 'timestamp')) t("column", position, type)
JOIN (SELECT 'player_id' AS c, count(player_id) AS non_null FROM player_profiles
      UNION ALL SELECT 'name', count(name) FROM player_profiles
      UNION ALL SELECT 'club', count(club) FROM player_profiles
      UNION ALL SELECT 'position_text', count(position_text) FROM player_profiles
      UNION ALL SELECT 'height_text', count(height_text) FROM player_profiles
      UNION ALL SELECT 'weight_text', count(weight_text) FROM player_profiles
      UNION ALL SELECT 'debut_text', count(debut_text) FROM player_profiles
      UNION ALL SELECT 'sport_debut_text', count(sport_debut_text) FROM player_profiles
      UNION ALL SELECT 'goals_text', count(goals_text) FROM player_profiles
      UNION ALL SELECT 'scraped_at', count(scraped_at) FROM player_profiles) n ON n.c = t."column"
CROSS JOIN (SELECT count(*) AS rows FROM player_profiles) r
