WITH /*include symbol_short_labels*/,
dist AS (
    SELECT a.symbol AS annotation, count(*) AS count, coalesce(min(l.label), a.symbol) AS label
    FROM annotations a LEFT JOIN short_labels l ON l.sym = a.symbol
    GROUP BY a.symbol
)
SELECT CAST(row_number() OVER (ORDER BY count DESC, annotation COLLATE "C") AS INTEGER) AS rank, annotation, count, label
FROM dist
ORDER BY count DESC, annotation COLLATE "C"
LIMIT 12
