SELECT
  bucket_name, metric, labels, last(value ORDER BY refreshed_at, query_file, row_id) AS value,
  min(refreshed_at) AS first_seen, max(refreshed_at) AS last_seen,
  max(refreshed_at) < max(last_refresh) AS lingering
FROM wide_samples
JOIN (SELECT bucket_name, max(refreshed_at) AS last_refresh FROM gauge_rows GROUP BY ALL)
  USING (bucket_name)
GROUP BY ALL
