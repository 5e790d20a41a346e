-- Shared CTE: sliding 30 s beat counts every 5 s from each record's start.
grid AS (
    SELECT patient_id, sampling_rate, CAST(t AS INTEGER) AS time_s
    FROM records, range(0, CAST(floor(n_samples / sampling_rate) AS BIGINT) - 30, 5) g(t)
),
series AS (
    SELECT g.patient_id, g.time_s,
           CAST(count(a.sample_index) AS BIGINT) AS beats,
           count(a.sample_index) * 60.0 / 30 AS heart_rate_bpm
    FROM grid g
    LEFT JOIN annotations a
      ON a.patient_id = g.patient_id
     AND a.symbol IN ('N', 'L', 'R', 'A', 'V', 'F', 'J')
     AND a.sample_index >= g.time_s * g.sampling_rate
     AND a.sample_index < (g.time_s + 30) * g.sampling_rate
    GROUP BY g.patient_id, g.time_s
)
