-- Shared CTE: the 13 window features, from the decoded rows expanded into every window that holds them.
expanded AS (
    SELECT d.*, (epoch_us(event_time) // ({slide_us}) - i) * ({slide_us}) AS ws
    FROM decoded d, range({per_row}) r(i)
    WHERE (epoch_us(event_time) // ({slide_us}) - i) * ({slide_us}) + ({size_us}) > epoch_us(event_time)
),
features AS (
    SELECT
        patient_id,
        count(*) AS sample_count,
        avg(channel_0) AS mean_channel_0,
        stddev_samp(channel_0) AS std_channel_0,
        min(channel_0) AS min_channel_0,
        max(channel_0) AS max_channel_0,
        CAST(count(*) FILTER (WHERE annotation <> '') AS BIGINT) AS beat_count,
        CAST(count(*) FILTER (WHERE is_arrhythmia) AS BIGINT) AS arrhythmia_count,
        coalesce(array_to_string(list_sort(list_distinct(list(annotation) FILTER (WHERE is_arrhythmia))), ','), '') AS arrhythmia_types,
        make_timestamptz(ws) AS window_start,
        make_timestamptz(ws + ({size_us})) AS window_end,
        round(CAST(count(*) FILTER (WHERE annotation <> '') AS DOUBLE) * 60.0 / {size_s}, 1) AS heart_rate_bpm,
        round(stddev_samp(channel_0) * 100.0, 2) AS rr_std_ms
    FROM expanded
    GROUP BY patient_id, ws
)
