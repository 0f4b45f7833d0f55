SELECT
  bucket_name, metric_name, product, hour_start, sum(value) AS total, count(*) AS series_count
FROM (
  SELECT series_id, date_trunc('hour', scraped_at) AS hour_start, arg_max(value, scraped_at) AS value
  FROM settled GROUP BY ALL
)
JOIN (
  SELECT *, [pair.label_value FOR pair IN labels IF pair.label_name = 'product'][1] AS product
  FROM scrape_series
) USING (series_id)
GROUP BY ALL
