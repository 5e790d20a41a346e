-- Shared CTE: first-match classification of the features (character containment, strict comparisons).
classified AS (
    SELECT f.*,
        CASE
            WHEN beat_count < 3 THEN 0
            WHEN regexp_matches(arrhythmia_types, '[VEF]') THEN 1
            WHEN regexp_matches(arrhythmia_types, '[AaJSj]') THEN 2
            WHEN heart_rate_bpm < 40 THEN 3
            WHEN heart_rate_bpm < 60 THEN 4
            WHEN heart_rate_bpm > 150 THEN 5
            WHEN heart_rate_bpm > 100 THEN 6
            WHEN coalesce(rr_std_ms, 0) > 100 THEN 7
            WHEN coalesce(rr_std_ms, 0) > 50 THEN 8
            ELSE 9
        END AS rule
    FROM features f
),
rules(rule, arrhythmia_type, severity, triggered_rule, confidence, requires_alert) AS (
    VALUES
        (0, 'Poor_Signal_Quality', 'Low', 'insufficient_beats_for_analysis', 0.30, false),
        (1, 'Ventricular_Premature_Contraction', 'High', 'annotation_ventricular_ectopic_V_E_F', 0.95, true),
        (2, 'Atrial_Premature_Beat', 'Medium', 'annotation_atrial_ectopic_A_a_J_S', 0.90, true),
        (3, 'Bradycardia', 'Critical', 'hr_below_40.0_bpm_severe', 0.85, true),
        (4, 'Bradycardia', 'Medium', 'hr_below_60.0_bpm', 0.80, true),
        (5, 'Tachycardia', 'Critical', 'hr_above_150.0_bpm_severe', 0.85, true),
        (6, 'Tachycardia', 'Medium', 'hr_above_100.0_bpm', 0.80, true),
        (7, 'Possible_AFib', 'High', 'rr_sdnn_above_100.0ms_high', 0.65, true),
        (8, 'Possible_AFib', 'Medium', 'rr_sdnn_above_50.0ms', 0.55, false),
        (9, 'Normal', 'Low', 'all_thresholds_within_normal_range', 0.90, false)
),
outcomes AS (
    SELECT c.*, r.arrhythmia_type, r.severity, r.triggered_rule, CAST(r.confidence AS DOUBLE) AS confidence, r.requires_alert
    FROM classified c JOIN rules r USING (rule)
)
