-- Every saved row, with its cells by column name: as text, as whole numbers and as money.
-- uses: saved_cells
SELECT store_file, row_label, source_name, count(kind)::INTEGER AS n_values,
       map_from_entries(list((column_name, cell_text))) AS texts,
       map_from_entries(list((column_name, whole))) AS wholes,
       map_from_entries(list((column_name, if(kind = 'VARCHAR',
           nullif(regexp_extract(translate(cell_text, '$,-', ''), '^[0-9]{1,18}$'), '')::BIGINT, whole)))) AS amounts,
       epoch_ms(max(whole) FILTER (column_name = 'captured' AND kind <> 'DOUBLE')) AS captured
FROM saved_cells WHERE row_label IS NOT NULL GROUP BY ALL
