-- uses: referring_columns
SELECT table_no, column_name, ref_dataset, ref_column, project_name, dataset,
       if(bool_or(is_child), 'forward', 'reverse') AS direction
FROM referring_columns
GROUP BY ALL
