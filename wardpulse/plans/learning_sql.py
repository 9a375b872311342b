"""DuckDB reference SQL for the learning queries whose results are exactly defined."""

from wardpulse.plans.shared_sql import ALERT_LOG_FIELDS, WITH_WINDOWS, alerts_cte

PATIENT_BASELINES = """WITH RECURSIVE kept AS (
    SELECT patient_id, heart_rate, count(*) OVER (PARTITION BY patient_id) AS n_readings, 0 AS n_rounds
    FROM hr_readings WHERE patient_id IS NOT NULL AND isfinite(heart_rate)
    UNION ALL
    SELECT patient_id, heart_rate, n_readings, n_rounds + 1
    FROM (
        SELECT *, abs(heart_rate - avg(heart_rate) OVER own) > 3 * stddev_pop(heart_rate) OVER own + 1e-6 AS is_outlier
        FROM kept WINDOW own AS (PARTITION BY patient_id)
    )
    QUALIFY NOT is_outlier AND bool_or(is_outlier) OVER (PARTITION BY patient_id)
)
SELECT patient_id, n_readings, count(*) AS n_kept, avg(heart_rate) AS baseline_hr, stddev_pop(heart_rate) AS sd_hr,
       n_rounds
FROM kept GROUP BY patient_id, n_readings, n_rounds QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY patient_id)"""

PERSONAL_THRESHOLD_ALERTS = f"""{WITH_WINDOWS},
thresholds AS (
    SELECT patient_id, ceil(baseline_hr + greatest(3 * sd_hr, 15) - 1e-6) AS own
    FROM ({PATIENT_BASELINES}) WHERE n_kept >= 30
),
judged AS (
    SELECT patient_id, s, avg_hr, coalesce(own, 100) AS threshold, avg_hr > threshold AND NOT isnan(avg_hr) AS is_breach
    FROM windows LEFT JOIN thresholds USING (patient_id)
),
{alerts_cte("judged")}
SELECT {ALERT_LOG_FIELDS}, threshold FROM alerts"""
