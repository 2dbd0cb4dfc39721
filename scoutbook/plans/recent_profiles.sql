-- recent_profiles: the expected result in DuckDB SQL over the raw tables; the tests compare the job with it.
SELECT CAST(row_number() OVER (ORDER BY scraped_at DESC, player_id DESC) AS INTEGER) AS rank,
       player_id, debut_text, sport_debut_text, scraped_at
FROM (SELECT DISTINCT * FROM player_profiles)
ORDER BY scraped_at DESC, player_id DESC LIMIT 3
