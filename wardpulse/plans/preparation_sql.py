"""DuckDB reference SQL for the preparation queries."""

from wardpulse.plans.shared_sql import DECIMAL_PATTERN, READINGS_CTE, period_start

_BASE_TIME = "TIMESTAMP '2026-06-14 00:00:00'"

_WITH_CELLS = f"""WITH numbers AS (
    SELECT *, CASE WHEN regexp_full_match(trim(heart_rate_text, ' '), '{DECIMAL_PATTERN}')
                   THEN try_cast(trim(heart_rate_text, ' ') AS DOUBLE) END AS number
    FROM sheet_rows
),
cells AS (
    SELECT *, CASE WHEN isfinite(number) THEN 'numeric'
                   WHEN coalesce(trim(heart_rate_text, ' '), '')
                        IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NaN', 'nan', 'NULL', 'null') THEN 'missing'
                   ELSE 'bad' END AS kind
    FROM numbers
)"""

_WITH_CSV = rf"""WITH texts AS (SELECT line_id, regexp_replace(line_text, '\r$', '') AS text FROM pooled_csv_lines),
fields AS (
    SELECT line_id, [trim(regexp_replace(trim(field, ' '), '^"(.*)"$', '\1'), ' ') FOR field IN split(text, ',')] AS f
    FROM texts WHERE trim(text, ' ') <> '' AND text <> 'patient_id,heart_rate'
),
typed AS (
    SELECT line_id, try_cast(f[1] AS BIGINT) AS patient_id, try_cast(f[2] AS DOUBLE) AS heart_rate,
           coalesce(len(f) = 2 AND regexp_full_match(f[1], '[+-]?\d+') AND regexp_full_match(f[2], '{DECIMAL_PATTERN}')
                    AND patient_id IS NOT NULL AND isfinite(heart_rate), false) AS is_valid
    FROM fields
),
series AS (
    SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY line_id) - 1 AS tick FROM typed WHERE is_valid
),
measured AS (SELECT *, (SELECT min(n) FROM (SELECT count(*) AS n FROM series GROUP BY patient_id)) AS t FROM series)"""

SHEET_RATE_VALIDATION = f"""{_WITH_CELLS}
SELECT source_file, count(*) FILTER (kind = 'numeric') AS n_numeric, count(*) FILTER (kind = 'missing') AS n_missing,
       count(*) FILTER (kind = 'bad') AS n_bad, arg_min(source_row, row_id) FILTER (kind = 'bad') AS first_bad_row,
       arg_min(heart_rate_text, row_id) FILTER (kind = 'bad') AS first_bad_text
FROM cells GROUP BY source_file"""

POOL_SHEET_READINGS = f"""{_WITH_CELLS}
SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS row_idx, row_idx % 30 + 1 AS patient_id,
       round_even(number * 100, 0) / 100 AS heart_rate
FROM cells WHERE kind = 'numeric'"""

POOLED_CSV_SCAN = f"""{_WITH_CSV}
SELECT line_id, CASE WHEN is_valid THEN patient_id END AS patient_id,
       CASE WHEN is_valid THEN heart_rate END AS heart_rate, is_valid
FROM typed"""

READINGS_PROFILE = f"""{_WITH_CSV}
SELECT count(*) AS n_readings, count(DISTINCT patient_id) AS n_patients, avg(heart_rate) AS mean_hr,
       100 * avg((heart_rate > 100)::INTEGER) AS pct_above
FROM series"""

SERIES_ALIGNMENT_LOSS = f"""{_WITH_CSV}
SELECT patient_id, count(*) AS n_readings, t AS n_ticks, count(*) - t AS n_cut,
       count(*) FILTER (tick >= t AND heart_rate > 100) AS n_cut_high,
       max(line_id) FILTER (tick = t - 1) AS last_kept_line_id
FROM measured GROUP BY patient_id, t"""

EXPORT_TICK_FILES = f"""{_WITH_CSV}
SELECT patient_id, tick, heart_rate, {_BASE_TIME} + to_seconds(30 * tick) AS event_time FROM measured WHERE tick < t
UNION ALL
SELECT patient_id, t, 70, {_BASE_TIME} + to_seconds(30 * (t - 1) + 600) FROM measured WHERE tick = 0"""

EXPORT_READING_SLICES = f"""WITH {READINGS_CTE},
timed AS (SELECT *, {period_start(f"us - epoch_us({_BASE_TIME})", 30)} // 30 AS tick FROM readings),
written AS (
    SELECT tick, patient_id, CASE WHEN isfinite(heart_rate) THEN heart_rate END AS heart_rate, us, false AS is_flush
    FROM timed
    UNION ALL
    SELECT DISTINCT max(tick) OVER () + 1, patient_id, 70, max(us) OVER () + 600000000, true FROM timed
)
SELECT tick, patient_id, heart_rate,
       replace(strftime(make_timestamp(us), '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS event_time_text, is_flush
FROM written"""
