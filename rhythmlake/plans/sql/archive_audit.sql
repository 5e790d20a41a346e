WITH files AS (
    SELECT regexp_extract(path, '^(.*/)', 1) AS folder, regexp_extract(path, '[^/]*$', 0) AS file_name, length, content
    FROM archive_files
),
listed AS (
    SELECT DISTINCT folder, trim(line) AS record
    FROM (SELECT folder, unnest(string_split(replace(decode(content), chr(13), ''), chr(10))) AS line
          FROM files WHERE file_name = 'RECORDS')
    WHERE trim(line) <> ''
),
per AS (
    SELECT l.folder, l.record,
           h.length AS hea, d.length AS dat, a.length AS atr
    FROM listed l
    LEFT JOIN files h ON h.folder = l.folder AND h.file_name = l.record || '.hea'
    LEFT JOIN files d ON d.folder = l.folder AND d.file_name = l.record || '.dat'
    LEFT JOIN files a ON a.folder = l.folder AND a.file_name = l.record || '.atr'
)
SELECT folder, record, hea IS NOT NULL AS has_hea, dat IS NOT NULL AS has_dat, atr IS NOT NULL AS has_atr,
       concat_ws(',', CASE WHEN hea IS NULL THEN 'hea' END, CASE WHEN dat IS NULL THEN 'dat' END,
                 CASE WHEN atr IS NULL THEN 'atr' END) AS missing,
       round((coalesce(hea, 0) + coalesce(dat, 0) + coalesce(atr, 0)) / 1024.0, 1) AS size_kb,
       hea IS NOT NULL AND dat IS NOT NULL AND atr IS NOT NULL AS complete
FROM per
