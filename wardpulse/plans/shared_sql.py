"""Shared expressions and CTEs for the DuckDB reference SQL that defines each query's expected result.

Timestamps are handled as epoch microseconds (``us``) or epoch seconds and returned as timezone-naive UTC,
so no statement depends on the session time zone. ``s`` is the window start in epoch seconds.
"""

DECIMAL_PATTERN = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"


def period_start(micros: str, period_seconds: int | str) -> str:
    """Build SQL that floors ``micros`` to the start of its epoch-aligned period, in epoch seconds."""
    period_micros = f"({period_seconds} * 1000000::BIGINT)"
    return f"(({micros}) - ((({micros}) % {period_micros}) + {period_micros}) % {period_micros}) // 1000000"


def at(epoch_seconds: str) -> str:
    """Build SQL that converts ``epoch_seconds`` to a timestamp."""
    return f"make_timestamp((({epoch_seconds}) * 1000000)::BIGINT)"


def rounded_average_sql(average: str) -> str:
    """Build SQL that rounds an average to two decimal places, matching the alert log."""
    return f"printf('%.2f', {average})::DOUBLE"


def window_line_sql() -> str:
    """Build SQL that formats a window's report line."""
    return f"""printf('  patient %2d | window %s-%s | avg HR %6s bpm%s', patient_id,
              strftime({at("s")}, '%H:%M:%S'), strftime({at("s + 120")}, '%H:%M:%S'),
              CASE WHEN NOT isnan(avg_hr) THEN printf('%.2f', avg_hr) ELSE 'nan' END,
              CASE WHEN is_breach THEN '  <-- HIGH' ELSE '' END)"""


def alert_message_sql() -> str:
    """Build SQL that formats an alert message."""
    return f"""printf('  *** CLINICAL ALERT *** patient %d: avg HR > 100 bpm in two consecutive windows (%s-%s), '
              || 'latest avg %.1f bpm',
              patient_id, strftime({at("s - 120")}, '%H:%M'), strftime({at("s")}, '%H:%M'), avg_hr)"""


def windows_cte(readings_table: str, cte_name: str = "windows") -> str:
    """Build a CTE that aggregates ``readings_table`` into the standard rule's tumbling windows."""
    return f"""{cte_name} AS (
    SELECT patient_id, {period_start("us", 120)} AS s, avg(heart_rate) AS avg_hr, count(*) AS n,
           coalesce(avg(heart_rate) > 100 AND NOT isnan(avg(heart_rate)), false) AS is_breach
    FROM {readings_table} GROUP BY 1, 2
)"""


def alerts_cte(windows_table: str = "windows", cte_name: str = "alerts") -> str:
    """Build a CTE that selects the breaches in ``windows_table`` that immediately follow another breach."""
    return f"""{cte_name} AS (
    SELECT curr.* FROM {windows_table} curr JOIN {windows_table} prev ON prev.patient_id = curr.patient_id AND prev.s = curr.s - 120
    WHERE curr.is_breach AND prev.is_breach
)"""


READINGS_CTE = f"""readings AS (
    SELECT reading_id, patient_id, heart_rate, delivery_no, epoch_us(event_time) AS us,
           epoch_us(received_at) AS received_us, {period_start("epoch_us(event_time)", 120)} AS s
    FROM hr_readings WHERE patient_id IS NOT NULL AND event_time IS NOT NULL
)"""

WITH_WINDOWS = f"WITH {READINGS_CTE}, {windows_cte('readings')}"
WITH_ALERTS = f"{WITH_WINDOWS}, {alerts_cte()}"

RUN_WINDOWS_CTE = """run_windows AS (
    SELECT *, s - 120 * row_number() OVER (PARTITION BY patient_id ORDER BY s) AS run FROM windows WHERE is_breach
)"""

ALERT_LOG_FIELDS = f"patient_id, {at('s - 120')} AS prev_window_start, {at('s')} AS curr_window_start, {rounded_average_sql('avg_hr')} AS avg_hr"

# With one micro-batch per delivery, lateness in batch N is based on the maximum event time up to batch N - 2.
DELIVERY_CTES = f"""{READINGS_CTE},
batches AS (
    SELECT delivery_no, max(max(epoch_us(event_time)) FILTER (patient_id IS NOT NULL))
               OVER (ORDER BY delivery_no ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) AS newest_us
    FROM hr_readings GROUP BY delivery_no
),
delivered AS (
    SELECT readings.*, coalesce((s + 120 + 240) * 1000000 <= newest_us, false) AS is_late
    FROM readings JOIN batches USING (delivery_no)
),
counted AS (SELECT * FROM delivered WHERE NOT is_late)"""

TICK_CTES = r"""first_lines AS (
    SELECT *, CASE WHEN json_valid(line_text) THEN line_text END AS object FROM tick_lines
    WHERE file_name NOT LIKE '.%' QUALIFY landed_at = min(landed_at) OVER (PARTITION BY file_name)
),
tick_fields AS (
    SELECT *, CASE WHEN json_type(object, '$.event_time') = 'VARCHAR' THEN object ->> '$.event_time' END AS given,
           regexp_replace(regexp_replace(given, '^(.{10})$', '\1T00:00'), '^(.{16})([^:].*)?$', '\1:00\2') AS time_text
    FROM first_lines WHERE regexp_matches(line_text, '\S')
),
ticks AS (
    SELECT line_id, file_name, landed_at,
           CASE WHEN json_type(object, '$.patient_id') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(object ->> '$.patient_id' AS BIGINT) END AS patient_id,
           CASE WHEN json_type(object, '$.heart_rate') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN try_cast(object ->> '$.heart_rate' AS DOUBLE) END AS heart_rate,
           CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?')
                THEN epoch_us(try_cast(time_text AS TIMESTAMP))
                WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
                THEN epoch_us(try_cast(time_text AS TIMESTAMPTZ)) END AS us
    FROM tick_fields
),
tick_readings AS (SELECT * FROM ticks WHERE patient_id IS NOT NULL AND us IS NOT NULL)"""


def rule_alerts_sql(condition: str) -> str:
    """Build SQL that computes each valid rule's alerts over the windows matching ``condition``."""
    return f"""WITH {READINGS_CTE},
rule_windows AS (
    SELECT rule_id, window_seconds, watermark_seconds, threshold, consecutive, patient_id,
           {period_start("us", "window_seconds")} AS start_s, avg(heart_rate) AS avg_hr
    FROM readings JOIN monitor_rules ON window_seconds > 0 AND consecutive > 0 GROUP BY ALL
),
breaches AS (
    SELECT *, start_s - window_seconds * row_number() OVER (PARTITION BY rule_id, patient_id ORDER BY start_s) AS run
    FROM rule_windows WHERE avg_hr > threshold AND NOT isnan(avg_hr) AND {condition}
)
SELECT rule_id, patient_id, {at("start_s - (consecutive - 1) * window_seconds")} AS prev_window_start,
       {at("start_s")} AS curr_window_start, {rounded_average_sql("avg_hr")} AS avg_hr
FROM breaches QUALIFY row_number() OVER (PARTITION BY rule_id, patient_id, run ORDER BY start_s) >= consecutive"""
