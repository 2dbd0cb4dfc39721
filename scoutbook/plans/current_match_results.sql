-- current_match_results: the expected result in DuckDB SQL over the raw tables; the tests compare the job with it.
SELECT * FROM match_results
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY received_at DESC) = 1
