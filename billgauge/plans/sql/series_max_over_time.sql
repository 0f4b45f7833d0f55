SELECT
  series_id, instant, max(value) AS max_value, count(*) AS samples,
  max(scraped_at) < instant - INTERVAL 2 MINUTES AS stale
FROM (
  SELECT
    *, time_bucket(INTERVAL 5 MINUTES, scraped_at) + to_minutes(unnest(range(0, 25, 5))) AS instant
  FROM settled
)
WHERE scraped_at <= instant AND scraped_at > instant - INTERVAL 20 MINUTES
GROUP BY series_id, instant
