"""DuckDB reference SQL for the exact (non-approximate) feed queries."""

from wardpulse.plans.shared_sql import READINGS_CTE, WITH_WINDOWS, at, period_start

PATIENT_SEQUENCE = f"""WITH {READINGS_CTE}
SELECT patient_id, row_number() OVER series - 1 AS tick, reading_id, make_timestamp(us) AS event_time, heart_rate,
       (us - lag(us) OVER series) / 1e6 AS gap_seconds
FROM readings WINDOW series AS (PARTITION BY patient_id ORDER BY us, reading_id)"""

RESAMPLE_TO_TICKS = f"""WITH {READINGS_CTE},
offers AS (
    SELECT *, {period_start("us", 30)} + unnest(range(0, 121, 30)) AS tick_s FROM readings WHERE isfinite(heart_rate)
)
SELECT patient_id, {at("tick_s")} AS tick_time, heart_rate, make_timestamp(us) AS measured_at
FROM offers WHERE tick_s * 1000000 - us BETWEEN 0 AND 119999999
QUALIFY row_number() OVER (PARTITION BY patient_id, tick_s ORDER BY us DESC, reading_id DESC) = 1"""

FEED_QUALITY = f"""WITH arrivals AS (
    SELECT *, max(event_time) OVER (PARTITION BY patient_id ORDER BY epoch_us(received_at)
                                    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM hr_readings
)
SELECT {at(period_start("epoch_us(received_at)", 3600))} AS hour_start, count(*) AS n_rows,
       count(*) - count(patient_id) AS n_no_patient, count(*) - count(event_time) AS n_no_time,
       count(*) FILTER (isfinite(heart_rate) IS NOT TRUE) AS n_no_rate,
       count(*) - count(DISTINCT reading_id) AS n_reloaded, count(*) FILTER (event_time > received_at) AS n_future,
       count(patient_id) FILTER (newest_before > event_time) AS n_out_of_order
FROM arrivals GROUP BY ALL"""

MONITORING_COVERAGE = f"""{WITH_WINDOWS}
SELECT w.patient_id, {at("min(w.s)")} AS first_window_start, (max(w.s) - min(w.s)) // 120 + 1 AS n_windows,
       n_windows - count(*) AS n_empty, count(*) FILTER (isnan(w.avg_hr) IS NOT FALSE) AS n_unusable,
       count(*) FILTER (NOT isnan(w.avg_hr) AND NOT isnan(prev.avg_hr)) / n_windows AS alertable_share
FROM windows w LEFT JOIN windows prev ON prev.patient_id = w.patient_id AND prev.s = w.s - 120 GROUP BY w.patient_id"""

FROZEN_SENSOR_RUNS = f"""WITH {READINGS_CTE},
latest AS (
    SELECT patient_id, us, arg_max(heart_rate, reading_id) AS heart_rate FROM readings WHERE isfinite(heart_rate)
    GROUP BY patient_id, us
),
marked AS (
    SELECT *, heart_rate <> lag(heart_rate) OVER series OR us - lag(us) OVER series > 120000000 AS starts_run
    FROM latest WINDOW series AS (PARTITION BY patient_id ORDER BY us)
),
numbered AS (SELECT *, count(*) FILTER (starts_run) OVER (PARTITION BY patient_id ORDER BY us) AS run FROM marked)
SELECT patient_id, make_timestamp(min(us)) AS run_start, make_timestamp(max(us)) AS run_end, heart_rate,
       count(*) AS n_readings
FROM numbered GROUP BY patient_id, run, heart_rate HAVING max(us) - min(us) >= 240000000"""
