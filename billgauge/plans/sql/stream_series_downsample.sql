SELECT
  series_id, date_trunc('hour', scraped_at) AS hour_start, count(*) AS samples,
  min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
  arg_max(value, scraped_at) AS last_value
FROM settled
GROUP BY ALL
