"""DuckDB reference SQL for the archive queries."""

from wardpulse.plans.shared_sql import (
    DECIMAL_PATTERN,
    TICK_CTES,
    alerts_cte,
    at,
    windows_cte,
)

_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d:\d\d"

_WITH_ALERT_LOG = rf"""WITH fields AS (
    SELECT line_id, split(rtrim(line_text, chr(13)), ',') AS f FROM alert_log_lines
    WHERE regexp_full_match(line_text, '[+-]?\d+,{_TIMESTAMP_PATTERN},{_TIMESTAMP_PATTERN},{DECIMAL_PATTERN}\r?')
),
typed AS (
    SELECT line_id, try_cast(f[1] AS BIGINT) AS patient_id, try_cast(f[2] AS TIMESTAMP) AS prev_window_start,
           try_cast(f[3] AS TIMESTAMP) AS curr_window_start, try_cast(f[4] AS DOUBLE) AS avg_hr
    FROM fields
),
logged AS (SELECT * FROM typed WHERE COLUMNS(*) IS NOT NULL AND isfinite(avg_hr)),
compacted AS (
    SELECT patient_id, prev_window_start, curr_window_start, avg_hr, count(*) OVER copies AS n_copies,
           count(DISTINCT (prev_window_start, avg_hr)) OVER copies > 1 AS has_conflict
    FROM logged WINDOW copies AS (PARTITION BY patient_id, curr_window_start)
    QUALIFY line_id = max(line_id) OVER copies
)"""

PARSE_TICK_LINES = f"""WITH {TICK_CTES}
SELECT line_id, patient_id, heart_rate, make_timestamp(us) AS event_time FROM ticks"""

BACKFILL_ALERTS = f"""WITH {TICK_CTES}, {windows_cte("tick_readings")}, {alerts_cte()}
SELECT patient_id, {at("s")} AS window_start, w.avg_hr, w.n, w.is_breach, a.n IS NOT NULL AS is_alert
FROM windows w LEFT JOIN alerts a USING (patient_id, s)"""

INGEST_TICK_FILES = f"""WITH {TICK_CTES}
SELECT l.file_name, make_timestamp(epoch_us(l.landed_at)) AS landed_at,
       CASE WHEN l.file_name LIKE '.%' THEN 'hidden'
            WHEN l.landed_at = min(l.landed_at) OVER (PARTITION BY l.file_name) THEN 'read'
            ELSE 'reused' END AS status,
       count(*) AS n_lines, count(r.us) AS n_readings
FROM tick_lines l LEFT JOIN tick_readings r USING (line_id) GROUP BY l.file_name, l.landed_at"""

ALERT_LOG_SCAN = f"{_WITH_ALERT_LOG} SELECT * FROM logged"

ALERT_LOG_COMPACTION = f"{_WITH_ALERT_LOG} SELECT * FROM compacted"

TOP_ALERTING_PATIENTS = f"""{_WITH_ALERT_LOG},
days AS (
    SELECT curr_window_start::DATE AS alert_date, patient_id, count(*) AS n_alerts, max(avg_hr) AS peak_avg_hr
    FROM compacted GROUP BY ALL
)
SELECT alert_date,
       row_number() OVER (PARTITION BY alert_date ORDER BY n_alerts DESC, peak_avg_hr DESC, patient_id)::INT AS place,
       patient_id, n_alerts, peak_avg_hr
FROM days QUALIFY place <= 10"""
