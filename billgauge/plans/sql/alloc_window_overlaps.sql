WITH windows AS (
  SELECT DISTINCT alloc_name, epoch(opens)::BIGINT AS opens, epoch(closes)::BIGINT AS closes
  FROM allocation WHERE alloc_name IS NOT NULL AND closes > opens
), judged AS (
  SELECT
    *,
    max(closes) OVER (in_turn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach,
    lead(opens) OVER in_turn AS next_opens
  FROM windows
  WINDOW in_turn AS (PARTITION BY alloc_name ORDER BY opens, closes)
)
SELECT
  alloc_name,
  count(*) AS windows,
  count(*) FILTER (reach > opens OR next_opens < closes) AS overlapping_windows,
  sum(closes - opens)::BIGINT AS claimed_seconds,
  sum(greatest(closes - greatest(opens, reach), 0))::BIGINT AS covered_seconds
FROM judged
GROUP BY ALL
HAVING overlapping_windows > 0
