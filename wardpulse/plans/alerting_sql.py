"""DuckDB reference SQL for the alerting queries."""

from wardpulse.plans.shared_sql import (
    ALERT_LOG_FIELDS,
    READINGS_CTE,
    RUN_WINDOWS_CTE,
    WITH_ALERTS,
    WITH_WINDOWS,
    alert_message_sql,
    alerts_cte,
    at,
    period_start,
    rule_alerts_sql,
    window_line_sql,
    windows_cte,
)

WINDOW_AVERAGES = f"""{WITH_WINDOWS}
SELECT patient_id, {at("s")} AS window_start, {at("s + 120")} AS window_end, avg_hr, n, is_breach FROM windows"""

SUSTAINED_ALERTS = f"{WITH_ALERTS} SELECT {ALERT_LOG_FIELDS} FROM alerts"

ALERTS_BY_RULE = rule_alerts_sql("true")

LOW_RATE_ALERTS = f"""WITH {READINGS_CTE},
windows AS (
    SELECT patient_id, s, avg(heart_rate) AS avg_hr, avg_hr < 55 AS is_breach
    FROM readings WHERE heart_rate > 0 GROUP BY patient_id, s
),
{alerts_cte()}
SELECT {ALERT_LOG_FIELDS} FROM alerts"""

KEYED_EVENT_ALERTS = f"""WITH breaches AS (
    SELECT user_id, {period_start("epoch_us(ts)", 21600)} AS s, avg(value) AS avg_value
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL HAVING avg(value) - 50 > 1e-9 AND NOT isnan(avg(value))
)
SELECT curr.user_id, {at("prev.s")} AS prev_window_start, {at("curr.s")} AS curr_window_start, curr.avg_value
FROM breaches curr JOIN breaches prev ON prev.user_id = curr.user_id AND prev.s = curr.s - 21600"""

BREACH_EPISODES = f"""{WITH_WINDOWS}, {RUN_WINDOWS_CTE}
SELECT patient_id, {at("min(s)")} AS episode_start, {at("max(s) + 120")} AS episode_end,
       count(DISTINCT s) AS n_windows, max(avg_hr) AS peak_avg_hr,
       {at("first(s ORDER BY avg_hr DESC, s)")} AS peak_window_start, avg(heart_rate) AS mean_hr
FROM run_windows JOIN readings USING (patient_id, s) GROUP BY patient_id, run HAVING n_windows >= 2"""

ALERT_NOTIFICATIONS = f"""WITH RECURSIVE {READINGS_CTE}, {windows_cte("readings")}, {alerts_cte()},
successors AS MATERIALIZED (
    SELECT patient_id, s, count(*) OVER (later RANGE BETWEEN 1 FOLLOWING AND 599 FOLLOWING) AS n_held,
           min(s) OVER (later RANGE BETWEEN 600 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_s,
           row_number() OVER later = 1 AS is_first
    FROM alerts WINDOW later AS (PARTITION BY patient_id ORDER BY s)
),
sent AS (
    SELECT * FROM successors WHERE is_first
    UNION ALL
    SELECT successors.* FROM sent
    JOIN successors ON successors.patient_id = sent.patient_id AND successors.s = sent.next_s
)
SELECT patient_id, {at("s")} AS curr_window_start, n_held FROM sent"""

WINDOW_REPORT = f"""{WITH_WINDOWS}
SELECT patient_id, {at("s")} AS window_start, row_number() OVER (ORDER BY patient_id, s) AS line_no,
       {window_line_sql()} AS report_line
FROM windows"""

FIRST_ALERT_MESSAGES = f"""{WITH_ALERTS}
SELECT row_number() OVER (ORDER BY s, patient_id)::INTEGER AS alert_no, patient_id, {at("s")} AS curr_window_start,
       {alert_message_sql()} AS message
FROM alerts QUALIFY alert_no <= 15"""

PATIENT_DAY_SUMMARY = f"""{WITH_ALERTS},
rates AS (
    SELECT patient_id, {at("s")}::DATE AS reading_date, count(*) AS n_rows,
           avg(heart_rate) FILTER (isfinite(heart_rate)) AS mean_hr,
           min(heart_rate) FILTER (isfinite(heart_rate)) AS min_hr,
           max(heart_rate) FILTER (isfinite(heart_rate)) AS max_hr
    FROM readings GROUP BY ALL
),
judged AS (
    SELECT patient_id, {at("s")}::DATE AS reading_date, count(*) AS n_windows,
           count(*) FILTER (w.is_breach) AS n_breaches, count(a.s) AS n_alerts, {at("min(a.s)")} AS first_alert_start
    FROM windows w LEFT JOIN alerts a USING (patient_id, s) GROUP BY ALL
)
SELECT * FROM rates JOIN judged USING (patient_id, reading_date)"""

HOURLY_ALERT_LOAD = f"""{WITH_ALERTS},
judged AS (
    SELECT w.patient_id, w.s, a.s IS NOT NULL AS is_alert, earlier.s IS NOT NULL AS follows_alert,
           count(a.s) OVER (PARTITION BY w.s) AS n_at_once
    FROM windows w LEFT JOIN alerts a ON a.patient_id = w.patient_id AND a.s = w.s
    LEFT JOIN alerts earlier ON earlier.patient_id = w.patient_id AND earlier.s = w.s - 120
)
SELECT date_trunc('hour', {at("s")}) AS hour_start, count(DISTINCT patient_id) AS n_patients,
       count(DISTINCT patient_id) FILTER (is_alert) AS n_alerted, count(*) FILTER (is_alert) AS n_alerts,
       count(*) FILTER (is_alert AND NOT follows_alert) AS n_new, max(n_at_once) AS peak_alerts
FROM judged GROUP BY ALL"""
