SELECT
  bucket_name, object_key,
  if(opens > covered, 'gap', 'overlap') AS issue,
  if(opens > covered, covered, opens) AS from_time,
  if(opens > covered, opens, least(closes, covered)) AS to_time,
  date_diff('second', from_time, to_time) AS seconds
FROM (
  SELECT
    *,
    max(closes) OVER (
      PARTITION BY bucket_name ORDER BY object_key ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS covered
  FROM (
    SELECT DISTINCT bucket_name, object_key, opens, closes
    FROM csv_uploads WHERE well_formed AND closes > opens
  )
)
WHERE opens <> covered
