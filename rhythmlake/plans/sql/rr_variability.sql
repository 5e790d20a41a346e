WITH /*include decoded_messages*/,
times AS (
    SELECT DISTINCT patient_id, epoch_us(event_time) AS t
    FROM decoded WHERE annotation IN ('N', 'L', 'R', 'A', 'a', 'J', 'S', 'V', 'F', 'e', 'j', 'E', '/', 'f', 'Q')
),
placed AS (
    SELECT patient_id, t, unnest(generate_series(t // 5000000 - 5, t // 5000000)) * 5000000 AS w FROM times
),
intervals AS (
    SELECT *, (t - lag(t) OVER (PARTITION BY patient_id, w ORDER BY t)) / 1000 AS rr FROM placed
),
changes AS (
    SELECT *, rr - lag(rr) OVER (PARTITION BY patient_id, w ORDER BY t) AS change FROM intervals
),
windows AS (
    SELECT patient_id, w, count(*) AS beats, avg(rr) AS mean_rr_ms, round(stddev_samp(rr), 2) AS sdnn_ms, sqrt(avg(change * change)) AS rmssd_ms
    FROM changes GROUP BY patient_id, w HAVING count(*) >= 3
)
SELECT patient_id, make_timestamptz(w) AS window_start, make_timestamptz(w + 30000000) AS window_end, beats, mean_rr_ms, sdnn_ms, rmssd_ms,
       CASE WHEN sdnn_ms > 100 THEN 'High' WHEN sdnn_ms > 50 THEN 'Medium' ELSE 'Low' END AS severity
FROM windows
