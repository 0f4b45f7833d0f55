SELECT row_id, metric, bucket_name, refreshed_at, labels, value FROM wide_samples
