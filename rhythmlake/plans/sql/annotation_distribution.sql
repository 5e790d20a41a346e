WITH /*include symbol_short_labels*/
SELECT a.symbol AS annotation, count(*) AS count, coalesce(min(l.label), a.symbol) AS label
FROM annotations a LEFT JOIN short_labels l ON l.sym = a.symbol
GROUP BY a.symbol
