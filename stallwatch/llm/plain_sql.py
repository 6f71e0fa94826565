"""Reference implementations of the corpus queries in DuckDB SQL, written for clarity rather than scale."""

EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH texts AS (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents)
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size, doc_id = keep_id AS kept,
       sha256(text) AS text_sha256,
       CASE WHEN count(*) OVER (PARTITION BY strlen(text)) = 1 THEN 'length'
            WHEN count(*) OVER (PARTITION BY strlen(text), left(text, 256)) = 1 THEN 'prefix'
            ELSE 'content' END AS settled_by
FROM texts WINDOW equal AS (PARTITION BY text)
"""

# Document sampling depends on Spark's hash functions, so this query covers only sizes and targets.
MIX_TARGETS_SQL = r"""
WITH RECURSIVE sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM sized GROUP BY source
),
levels(pass, level) AS (
    SELECT 0, 0::DOUBLE
    UNION ALL
    SELECT pass + 1, (SELECT (sum(source_size) - sum(if(level * weight > 3 * source_size, 3 * source_size, 0)))
                             / sum(if(level * weight > 3 * source_size, 0, weight)) FROM sources)
    FROM levels WHERE pass <= (SELECT count(*) FROM sources)
)
SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""
