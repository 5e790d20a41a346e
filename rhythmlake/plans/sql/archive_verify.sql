WITH named AS (
    SELECT regexp_extract(path, '^(.*/)([^/]*)$', 1) AS folder, regexp_extract(path, '^(.*/)([^/]*)$', 2) AS file, content FROM archive_mirror
),
lines AS (
    SELECT folder, unnest(string_split(decode(content), chr(10))) AS line, generate_subscripts(string_split(decode(content), chr(10)), 1) AS place
    FROM named WHERE file = 'SHA256SUMS'
),
listed AS (
    SELECT folder, substr(line, 67) AS file, lower(arg_max(left(line, 64), place)) AS expected_sha256
    FROM lines WHERE regexp_full_match(line, '[0-9A-Fa-f]{64}  .+') GROUP BY ALL
),
present AS (SELECT folder, file, sha256(content) AS actual_sha256 FROM named WHERE file <> 'SHA256SUMS')
SELECT folder, file,
       CASE WHEN expected_sha256 IS NULL THEN 'unlisted' WHEN actual_sha256 IS NULL THEN 'missing'
            WHEN expected_sha256 <> actual_sha256 THEN 'changed' ELSE 'ok' END AS status,
       expected_sha256, actual_sha256
FROM present FULL JOIN listed USING (folder, file) WHERE file <> 'SHA256SUMS'
