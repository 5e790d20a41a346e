WITH /*include decoded_messages*/, /*include window_features_core size_s=30 slide_us=5000000 size_us=30000000 per_row=6*/, /*include rule_table*/
SELECT CAST(r.rule AS INTEGER) AS rule, r.triggered_rule,
       CAST(count(o.rule) AS BIGINT) AS windows,
       CAST(count(o.rule) FILTER (WHERE o.requires_alert) AS BIGINT) AS alerts
FROM rules r LEFT JOIN outcomes o ON o.rule = r.rule
GROUP BY r.rule, r.triggered_rule
