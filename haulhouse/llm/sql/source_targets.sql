-- Each document's size with its source's size and target: weights 5, 2, 1, a budget of 150%, at most 2 copies.
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents
), weighted AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized
    GROUP BY source
), levels AS (
    -- The words per unit of weight if exactly the sources that fill up before this one are full.
    SELECT (1.5 * sum(source_size) OVER () - 2 * coalesce(sum(source_size) OVER earlier, 0))::DOUBLE
           / (sum(weight) OVER () - coalesce(sum(weight) OVER earlier, 0)) AS level
    FROM weighted
    WINDOW earlier AS (ORDER BY source_size / weight, source ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT doc_id, size, source_size, least(weight * (SELECT max(level) FROM levels), 2.0::DOUBLE * source_size) AS target
FROM sized
JOIN weighted ON sized.source IS NOT DISTINCT FROM weighted.source
