SELECT
  bucket_name, refreshed_at, metric, labels, count(*) AS files,
  list(query_file ORDER BY query_file DESC)[1] AS winning_file,
  list(last_value ORDER BY query_file DESC)[1] AS value,
  list(query_file ORDER BY query_file DESC)[2] AS losing_file,
  list(last_value ORDER BY query_file DESC)[2] AS lost_value
FROM (
  SELECT bucket_name, refreshed_at, metric, labels, query_file, arg_max(value, row_id) AS last_value
  FROM wide_samples GROUP BY ALL
)
GROUP BY bucket_name, refreshed_at, metric, labels
HAVING files > 1
