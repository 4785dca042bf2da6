SELECT folder, table_name, data_lines,
       data_lines - coalesce(faultless, 0) AS rejected,
       coalesce(faultless - loaded, 0) AS superseded,
       coalesce(loaded, 0) AS loaded,
       coalesce(null_fields, 0) AS null_fields
FROM (SELECT folder, table_name, count(*) FILTER (line_no != 1) AS data_lines FROM csv_lines GROUP BY ALL)
LEFT JOIN export_tallies USING (folder, table_name)
