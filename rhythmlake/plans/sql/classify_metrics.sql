WITH /*include decoded_messages*/, /*include window_features_core size_s=30 slide_us=5000000 size_us=30000000 per_row=6*/,
tokens AS (
    SELECT f.*, string_split(coalesce(arrhythmia_types, ''), ',') AS syms,
           CASE WHEN NOT isnan(heart_rate_bpm) THEN heart_rate_bpm END AS rate,
           coalesce(CASE WHEN NOT isnan(rr_std_ms) THEN rr_std_ms END, 0) AS rr
    FROM features f
),
classified AS (
    SELECT t.*,
        CASE
            WHEN beat_count < 3 THEN 0
            WHEN list_has_any(syms, ['V', 'E', 'F']) THEN 1
            WHEN list_has_any(syms, ['A', 'a', 'J', 'S', 'j']) THEN 2
            WHEN rate < 40 THEN 3
            WHEN rate < 60 THEN 4
            WHEN rate > 150 THEN 5
            WHEN rate > 100 THEN 6
            WHEN rr > 100 THEN 7
            WHEN rr > 50 THEN 8
            ELSE 9
        END AS rule
    FROM tokens t
),
/*include rule_outcomes*/
SELECT patient_id, window_start, r.arrhythmia_type, r.severity, r.triggered_rule, heart_rate_bpm,
       rr_std_ms AS rr_variability_ms, CAST(r.confidence AS DOUBLE) AS confidence, r.requires_alert
FROM classified c JOIN rules r USING (rule)
