-- drivers_named: the expected result in DuckDB SQL over the raw tables; the tests compare the job with it.
SELECT DISTINCT driver_id, name FROM driver_careers WHERE contains(name, 'Mar')
