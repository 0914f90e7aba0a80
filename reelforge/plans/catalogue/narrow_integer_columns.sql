-- uses: dump_cells
WITH counted AS (
    SELECT table_name, column_name, count(cell) AS n_values, count(cell) - count(whole) AS n_blocking,
           min(whole) AS low, max(whole) AS high
    FROM (SELECT *, nullif(regexp_extract(cell, '^(-?[0-9]{1,18})(\.0+)?$', 1), '')::BIGINT AS whole FROM dump_cells)
    GROUP BY ALL
)
SELECT * EXCLUDE (low, high), if(n_blocking = 0, 'bigint', 'string') AS result_type,
       if(n_blocking = 0, low, NULL) AS min_value, if(n_blocking = 0, high, NULL) AS max_value
FROM counted
