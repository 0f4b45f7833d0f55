SELECT
  series_id, scraped_at::DATE AS day,
  sum(if(value < value_before, value, coalesce(value - value_before, 0))) AS increase,
  count(*) FILTER (value < value_before) AS resets, arg_max(value, scraped_at) AS closing_value
FROM steps
GROUP BY ALL
