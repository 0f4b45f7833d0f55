SELECT bucket_name, metric, labels, value, refreshed_at, query_file
FROM wide_samples
WHERE row_id NOT IN (SELECT row_id FROM metric_claims WHERE label_names <> expected_labels)
QUALIFY row_number() OVER (
  PARTITION BY bucket_name, metric, labels ORDER BY refreshed_at DESC, query_file DESC, row_id DESC
) = 1
