-- Shared CTE: the beats of recordings with a header in order, each with its run of successive beats of one origin.
marks AS (
    SELECT patient_id, sample_index, arg_max(symbol, ordinal) AS symbol FROM annotations GROUP BY ALL
),
beats AS (
    SELECT patient_id, sample_index, sampling_rate,
           CASE WHEN symbol IN ('V', 'E', 'F') THEN 'ventricular' WHEN symbol IN ('A', 'a', 'J', 'S', 'j') THEN 'atrial' ELSE 'other' END AS origin
    FROM marks JOIN records USING (patient_id)
    WHERE symbol IN ('N', 'L', 'R', 'A', 'a', 'J', 'S', 'V', 'F', 'e', 'j', 'E', '/', 'f', 'Q')
),
followed AS (
    SELECT *, lag(origin) OVER w AS before_origin, lag(sample_index) OVER w AS before_index
    FROM beats WINDOW w AS (PARTITION BY patient_id ORDER BY sample_index)
),
numbered AS (
    SELECT *, sum(CASE WHEN before_origin = origin THEN 0 ELSE 1 END) OVER (PARTITION BY patient_id ORDER BY sample_index) AS run
    FROM followed
),
runs AS (
    SELECT patient_id, origin, min(sample_index) AS start_index, max(sample_index) AS end_index, count(*) AS beats, any_value(sampling_rate) AS sampling_rate
    FROM numbered GROUP BY patient_id, origin, run
)
