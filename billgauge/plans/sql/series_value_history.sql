SELECT
  series_id, min(scraped_at) AS valid_from,
  lead(min(scraped_at)) OVER (PARTITION BY series_id ORDER BY run) AS valid_to,
  max(scraped_at) AS last_seen, min(value) AS value, count(*) AS samples
FROM (
  SELECT
    *,
    count(*) FILTER (value <> value_before) OVER (PARTITION BY series_id ORDER BY scraped_at) AS run
  FROM steps
)
GROUP BY series_id, run
