"""DuckDB SQL for the expected results of the streaming queries."""

from wardpulse.plans.alerting_sql import ALERT_NOTIFICATIONS, SUSTAINED_ALERTS
from wardpulse.plans.shared_sql import (
    ALERT_LOG_FIELDS,
    DELIVERY_CTES,
    READINGS_CTE,
    RUN_WINDOWS_CTE,
    WITH_WINDOWS,
    alerts_cte,
    at,
    rule_alerts_sql,
    windows_cte,
)

_MAX_EVENT_TIME_US = "(SELECT max(us) FROM readings)"

_CLOSED_WINDOWS = f"""SELECT patient_id, {at("s")} AS window_start, {at("s + 120")} AS window_end, avg_hr, n
FROM windows WHERE (s + 120 + 240) * 1000000 <= {_MAX_EVENT_TIME_US}"""

STREAM_CLOSED_WINDOWS = (
    f"WITH {DELIVERY_CTES}, {windows_cte('counted')} {_CLOSED_WINDOWS}"
)

STREAM_SUSTAINED_ALERTS = f"""WITH {DELIVERY_CTES}, {windows_cte("counted")}, {alerts_cte()}
SELECT {ALERT_LOG_FIELDS} FROM alerts"""

STREAM_DROPPED_READINGS = f"""WITH {DELIVERY_CTES}
SELECT reading_id, patient_id, heart_rate, make_timestamp(us) AS event_time, delivery_no FROM delivered WHERE is_late"""

STREAM_BREACH_WINDOWS = f"{WITH_WINDOWS} {_CLOSED_WINDOWS} AND is_breach"

STREAM_ALERTS_BY_RULE = rule_alerts_sql(
    f"watermark_seconds >= 0 AND (start_s + window_seconds + watermark_seconds) * 1000000 <= {_MAX_EVENT_TIME_US}"
)

STREAM_ALARM_CHANGES = f"""{WITH_WINDOWS}, {RUN_WINDOWS_CTE},
runs AS (SELECT patient_id, run, min(s) AS first_s, max(s) AS last_s, count(*) AS k FROM run_windows GROUP BY ALL),
changes AS (
    SELECT patient_id, first_s + 240 AS changed_s, 'raised' AS change_kind, first_s, 2 AS n_windows
    FROM runs WHERE k >= 2
    UNION ALL
    SELECT patient_id, last_s + 240, 'cleared', first_s, k FROM runs WHERE k >= 2
)
SELECT patient_id, {at("changed_s")} AS changed_at, change_kind, {at("first_s")} AS run_start, n_windows
FROM changes WHERE (changed_s + 240) * 1000000 <= {_MAX_EVENT_TIME_US}"""

STREAM_NOTIFICATIONS = f"""WITH {READINGS_CTE}
SELECT patient_id, curr_window_start, avg_hr
FROM ({ALERT_NOTIFICATIONS}) JOIN ({SUSTAINED_ALERTS}) USING (patient_id, curr_window_start)
WHERE epoch_us(curr_window_start) + (120 + 240) * 1000000 <= {_MAX_EVENT_TIME_US}"""

STREAM_SILENT_PATIENTS = f"""WITH {READINGS_CTE},
times AS (SELECT patient_id, us, count(*) AS n FROM readings WHERE isfinite(heart_rate) GROUP BY ALL),
gaps AS (SELECT *, us - lag(us) OVER (PARTITION BY patient_id ORDER BY us) > 240000000 AS is_break FROM times),
spells AS (SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY patient_id ORDER BY us) AS spell FROM gaps)
SELECT patient_id, make_timestamp(max(us)) AS last_seen, make_timestamp(min(us)) AS first_seen,
       sum(n)::BIGINT AS n_readings
FROM spells GROUP BY patient_id, spell HAVING max(us) + 480000000 <= (SELECT max(us) // 1000 * 1000 FROM times)"""

STREAM_WINDOW_UPSERTS = f"""WITH {DELIVERY_CTES}
SELECT patient_id, {at("s")} AS window_start, avg(heart_rate) AS avg_hr, count(*) AS n,
       max(delivery_no) AS last_delivery
FROM counted GROUP BY ALL"""

STREAM_UNIQUE_READINGS = f"""WITH {READINGS_CTE}
SELECT patient_id, make_timestamp(us) AS event_time, heart_rate, min(delivery_no) AS first_delivery
FROM readings GROUP BY ALL"""

STREAM_PATIENT_STATUS = f"""{WITH_WINDOWS}, {RUN_WINDOWS_CTE},
latest AS (
    SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY us DESC, reading_id DESC) = 1
),
runs AS (SELECT patient_id, run, max(s) AS s, count(*) AS k FROM run_windows GROUP BY patient_id, run)
SELECT patient_id, make_timestamp(us) AS last_event_time, heart_rate AS last_heart_rate,
       (SELECT {at("max(s)")} FROM runs WHERE runs.patient_id = latest.patient_id) AS last_breach_start,
       coalesce(k, 0) AS current_run
FROM latest LEFT JOIN runs USING (patient_id, s)"""
