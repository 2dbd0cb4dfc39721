-- latest_player_profiles: the expected result in DuckDB SQL over the raw tables; the tests compare the job with it.
SELECT * FROM player_profiles
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY scraped_at DESC) = 1
