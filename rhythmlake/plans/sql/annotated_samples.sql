-- NaN and infinities are recognised by their text: Parquet statistics exclude NaN, so a
-- statistics-driven isnan() on a scanned column can be folded away.
WITH marks AS (
    SELECT patient_id, sample_index, arg_max(symbol, ordinal) AS annotation
    FROM annotations GROUP BY patient_id, sample_index
),
labels(sym, label) AS (
    VALUES ('N', 'Normal beat'), ('L', 'Left bundle branch block beat'), ('R', 'Right bundle branch block beat'),
           ('A', 'Atrial premature beat'), ('a', 'Aberrated atrial premature beat'),
           ('J', 'Nodal (junctional) premature beat'), ('S', 'Supraventricular premature beat'),
           ('V', 'Premature ventricular contraction'), ('F', 'Fusion of ventricular and normal beat'),
           ('e', 'Atrial escape beat'), ('j', 'Nodal (junctional) escape beat'), ('E', 'Ventricular escape beat'),
           ('/', 'Paced beat'), ('f', 'Fusion of paced and normal beat'), ('Q', 'Unclassifiable beat'),
           ('~', 'Signal quality change')
),
joined AS (
    SELECT s.patient_id, s.sample_index, s.channel_0, s.channel_1, r.sampling_rate, coalesce(m.annotation, '') AS annotation
    FROM signals s
    JOIN records r ON r.patient_id = s.patient_id
    LEFT JOIN marks m ON m.patient_id = s.patient_id AND m.sample_index = s.sample_index
)
SELECT j.patient_id, j.sample_index,
       CASE CAST(channel_0 AS VARCHAR) WHEN 'nan' THEN 0.0 WHEN 'inf' THEN 1.7976931348623157e308
            WHEN '-inf' THEN -1.7976931348623157e308 ELSE channel_0 END AS channel_0,
       CASE CAST(channel_1 AS VARCHAR) WHEN 'nan' THEN 0.0 WHEN 'inf' THEN 1.7976931348623157e308
            WHEN '-inf' THEN -1.7976931348623157e308 ELSE channel_1 END AS channel_1,
       CAST(sampling_rate AS INTEGER) AS sampling_rate,
       j.annotation,
       coalesce(l.label, '') AS annotation_label,
       j.annotation IN ('V', 'E', 'F', 'A', 'a', 'J', 'S', 'e', 'j') AS is_arrhythmia
FROM joined j LEFT JOIN labels l ON l.sym = j.annotation
