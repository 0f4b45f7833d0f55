SELECT
  row_id, bucket_name, query_file, column_name, cell_text, fault AS reason,
  (count(fault) OVER whole_row)::INT AS faulty_cells,
  (count(*) FILTER (is_value) OVER whole_row)::INT AS lost_samples
FROM wide_rows JOIN wide_cells USING (row_id)
WINDOW whole_row AS (PARTITION BY row_id)
QUALIFY place = min(place) FILTER (fault IS NOT NULL) OVER whole_row
