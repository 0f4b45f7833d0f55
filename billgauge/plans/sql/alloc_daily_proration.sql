SELECT
  alloc_name, midnight::DATE AS day,
  sum(
    cost * epoch(least(closes, midnight + INTERVAL 1 DAY) - greatest(opens, midnight))
      / epoch(closes - opens)
  ) AS cost,
  count(DISTINCT line_id) AS line_count
FROM (
  SELECT *, unnest(range(opens::DATE::TIMESTAMP, closes, INTERVAL 1 DAY)) AS midnight
  FROM components WHERE closes > opens
)
GROUP BY ALL
