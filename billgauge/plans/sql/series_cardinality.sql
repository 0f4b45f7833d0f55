WITH pairs AS (
  SELECT DISTINCT series_id, bucket_name, metric_name, label_name, coalesce(label_value, '') AS value
  FROM (SELECT * EXCLUDE (labels), unnest(labels, recursive := true) FROM scrape_series)
  WHERE label_name IS NOT NULL
), counted AS (
  SELECT *, count(*) OVER (PARTITION BY bucket_name, metric_name, label_name, value) AS carriers
  FROM pairs
)
SELECT
  bucket_name, metric_name, label_name, count(DISTINCT series_id) AS series_count,
  count(DISTINCT value) AS distinct_values, first(value ORDER BY carriers DESC, value) AS top_value,
  max(carriers) AS top_series, metric_series
FROM counted
JOIN (SELECT bucket_name, metric_name, count(*) AS metric_series FROM scrape_series GROUP BY ALL)
  USING (bucket_name, metric_name)
GROUP BY ALL
