-- driver_name_index: the expected result in DuckDB SQL over the raw tables; the tests compare the job with it.
WITH c AS (SELECT name, count(*) AS drivers FROM (SELECT DISTINCT * FROM driver_careers) GROUP BY name),
i AS (SELECT name, CAST(drivers AS BIGINT) AS drivers,
             CAST(row_number() OVER (ORDER BY drivers DESC, encode(name)) - 1 AS INTEGER) AS name_index,
             count(*) OVER () AS total
      FROM c)
SELECT name, drivers, name_index, CASE WHEN name_index < total - 1 THEN name_index END AS hot FROM i
