"""DuckDB reference SQL for the monitoring queries."""

from wardpulse.plans.shared_sql import (
    ALERT_LOG_FIELDS,
    TICK_CTES,
    WITH_ALERTS,
    alert_message_sql,
    alerts_cte,
    period_start,
    window_line_sql,
    windows_cte,
)


def _closed_windows_sql(arrivals_sql: str) -> str:
    """Build CTEs for a flushed monitor's windows and the micro-batch that finalizes each (one batch per ``step``)."""
    return f"""arrivals AS ({arrivals_sql}),
batches AS (
    SELECT step, row_number() OVER in_order - 1 AS number,
           max(max(us) FILTER (patient_id IS NOT NULL)) OVER (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - 240000000 AS watermark_us
    FROM arrivals GROUP BY step WINDOW in_order AS (ORDER BY step)
),
limits AS (SELECT step, lag(watermark_us) OVER (ORDER BY step) AS closed_us FROM batches),
counted AS (
    SELECT * FROM arrivals JOIN limits USING (step) WHERE patient_id IS NOT NULL AND us IS NOT NULL
        AND (({period_start("us", 120)} + 120) * 1000000 <= closed_us) IS NOT TRUE
),
{windows_cte("counted")}, {alerts_cte()},
closings AS (
    SELECT s, coalesce(min(number), (SELECT count(*) FROM batches)) AS batch_no
    FROM (SELECT DISTINCT s FROM windows) LEFT JOIN batches ON (s + 120) * 1000000 <= watermark_us GROUP BY s
),
closed AS (
    SELECT w.*, batch_no, a.n IS NOT NULL AS is_alert
    FROM windows w JOIN closings USING (s) LEFT JOIN alerts a USING (patient_id, s)
),
headers AS (
    SELECT batch_no, printf('===== batch %d: %d finalized window(s) =====', batch_no, count(*)) AS header
    FROM closed GROUP BY batch_no
)"""


_ARRIVALS_BY_DELIVERY = "SELECT delivery_no AS step, patient_id, heart_rate, epoch_us(event_time) AS us FROM hr_readings"
_ARRIVALS_BY_LANDING = f"""SELECT {period_start("epoch_us(first_lines.landed_at)", 21600)} AS step, patient_id, heart_rate, us
FROM first_lines LEFT JOIN ticks USING (line_id)"""

MONITOR_HEART_RATES = f"""WITH {TICK_CTES}, {windows_cte("tick_readings")}, {alerts_cte()}
SELECT {ALERT_LOG_FIELDS} FROM alerts WHERE (s + 120 + 240) * 1000000 <= (SELECT max(us) FROM tick_readings)"""

MONITOR_RESTART = f"{WITH_ALERTS} SELECT {ALERT_LOG_FIELDS} FROM alerts"

MONITOR_RUN_SUMMARY = f"""WITH {_closed_windows_sql(_ARRIVALS_BY_DELIVERY)}
SELECT batch_no, count(*) AS n_windows, count(*) FILTER (is_breach) AS n_breaches,
       count(*) FILTER (is_alert) AS n_alerts
FROM closed GROUP BY batch_no"""

MONITOR_TRANSCRIPT = f"""WITH {TICK_CTES}, {_closed_windows_sql(_ARRIVALS_BY_LANDING)},
shown AS (
    SELECT batch_no, patient_id, s, 'window' AS line_kind, {window_line_sql()} AS line_text FROM closed
    UNION ALL SELECT batch_no, patient_id, s + 1, 'alert', {alert_message_sql()} FROM closed WHERE is_alert
    UNION ALL SELECT batch_no, NULL, NULL, 'header', header FROM headers
)
SELECT batch_no, row_number() OVER (PARTITION BY batch_no ORDER BY patient_id NULLS FIRST, s) AS line_no, line_kind,
       line_text
FROM shown"""

MONITOR_CLOSING_SUMMARY = f"""WITH {_closed_windows_sql(_ARRIVALS_BY_DELIVERY)},
shown AS (
    SELECT 1 AS part, 0 AS place, 'micro-batches that finalized windows: ' || count(*) AS line_text FROM headers
    UNION ALL SELECT 2, 0, 'clinical alerts fired: ' || count(*) FROM alerts
    UNION ALL SELECT 3, 0, '--- batch headers ---'
    UNION ALL SELECT 4, batch_no, header FROM headers
    UNION ALL SELECT 5, 0, '--- clinical alerts (first 15) ---'
    UNION ALL SELECT 6, row_number() OVER (ORDER BY batch_no, patient_id, s) AS place, {alert_message_sql()}
    FROM closed WHERE is_alert QUALIFY place <= 15
)
SELECT row_number() OVER (ORDER BY part, place) AS line_no, line_text FROM shown"""
