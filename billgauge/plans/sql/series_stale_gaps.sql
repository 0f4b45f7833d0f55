SELECT
  series_id, time_before AS last_seen, scraped_at AS next_seen, value_before, value AS value_after,
  floor(epoch(scraped_at - time_before) / 600 + 0.5)::BIGINT - 1 AS missed_scrapes
FROM steps
WHERE scraped_at - time_before > INTERVAL 15 MINUTES
