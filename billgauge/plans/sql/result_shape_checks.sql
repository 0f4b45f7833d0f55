SELECT
  min(row_id) AS first_row_id, bucket_name, query_file,
  CASE
    WHEN len(names) = 0 THEN 'no_columns'
    WHEN NOT valid_names THEN 'bad_name'
    WHEN NOT well_named THEN 'repeated_name'
    WHEN len(metrics) = 0 THEN 'no_metrics'
    ELSE 'ok'
  END AS verdict,
  CASE WHEN well_named AND len(names) > 0 THEN coalesce(array_to_string(metrics, ','), '') END
    AS metric_names,
  CASE WHEN well_named AND len(names) > 0 THEN coalesce(array_to_string(label_list, ','), '') END
    AS label_names,
  count(*) AS row_count
FROM wide_rows
GROUP BY bucket_name, query_file, names, metrics, label_list, valid_names, well_named
