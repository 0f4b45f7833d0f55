SELECT
  bucket_name, metric, query_file, label_names AS found_labels, expected_labels, owner_file,
  count(*) AS row_count, min(refreshed_at) AS first_seen
FROM metric_claims
WHERE label_names <> expected_labels
GROUP BY ALL
