-- Every cell of the five dumps.
-- uses: dump_rows
SELECT table_name, unnest(map_keys(cells)) AS column_name, unnest(map_values(cells)) AS cell FROM dump_rows
