WITH episodes AS (
/*include alert_episodes*/
)
SELECT CAST(episode_start AT TIME ZONE 'UTC' AS DATE) AS report_date, arrhythmia_type, count(*) AS episodes,
       count(DISTINCT patient_id) AS patients, CAST(sum(alerts) AS BIGINT) AS alerts
FROM episodes GROUP BY ALL
