"""DuckDB reference SQL for the rule review queries."""

from wardpulse.plans.shared_sql import (
    READINGS_CTE,
    WITH_ALERTS,
    WITH_WINDOWS,
    alerts_cte,
    at,
    period_start,
    windows_cte,
)


def _arrivals_sql(delays_sql: str) -> str:
    """Build CTEs that pair each reading with its window's close time for each watermark delay in ``delays_sql``."""
    return f"""first_arrivals AS (
    SELECT us, min(min(received_us)) OVER (ORDER BY us DESC) AS closed_us FROM readings GROUP BY us
),
candidates AS (SELECT *, unnest({delays_sql}) AS delay_seconds FROM readings),
arrivals AS (
    SELECT c.*, closed_us, coalesce(received_us > closed_us, false) AS is_late
    FROM candidates c ASOF LEFT JOIN first_arrivals f ON (c.s + 120 + delay_seconds) * 1000000 <= f.us
)"""


_LIVE_ALERTS_CTES = f"""{_arrivals_sql("[240]")}, timely AS (SELECT * FROM arrivals WHERE NOT is_late),
{windows_cte("timely", "live_windows")}, {alerts_cte("live_windows", "live_alerts")}"""

ALERT_CONTEXT = f"""{WITH_ALERTS},
spans AS (SELECT patient_id, s AS alert_s, unnest(range(-720, 720, 120)) AS shift FROM alerts),
rates AS (
    SELECT spans.*, heart_rate,
           CASE WHEN shift < -120 THEN 'before' WHEN shift > 0 THEN 'after' ELSE 'during' END AS part
    FROM spans LEFT JOIN readings r
        ON r.patient_id = spans.patient_id AND r.s = alert_s + shift AND isfinite(heart_rate)
)
SELECT patient_id, {at("alert_s")} AS curr_window_start,
       count(heart_rate) FILTER (part = 'before') AS n_before, count(heart_rate) FILTER (part = 'during') AS n_during,
       count(heart_rate) FILTER (part = 'after') AS n_after, avg(heart_rate) FILTER (part = 'before') AS mean_before,
       avg(heart_rate) FILTER (part = 'during') AS mean_during, avg(heart_rate) FILTER (part = 'after') AS mean_after
FROM rates GROUP BY ALL"""

SPIKE_VERSUS_SUSTAINED = f"""{WITH_ALERTS},
sustained AS (SELECT DISTINCT patient_id, unnest([s - 120, s]) AS s, true AS has_neighbour FROM alerts)
SELECT patient_id, count(*) AS n_high, count(*) FILTER (NOT is_breach) AS n_no_breach,
       count(*) FILTER (is_breach AND has_neighbour IS NULL) AS n_isolated, count(has_neighbour) AS n_sustained
FROM readings JOIN windows USING (patient_id, s) LEFT JOIN sustained USING (patient_id, s)
WHERE isfinite(heart_rate) AND heart_rate > 100 GROUP BY patient_id"""

SPIKE_DRIVEN_ALERTS = f"""{WITH_ALERTS},
rest AS (
    SELECT * FROM readings
    QUALIFY row_number() OVER (PARTITION BY patient_id, s ORDER BY heart_rate DESC NULLS LAST) > 1
),
trimmed AS (SELECT patient_id, s, avg(heart_rate) AS hr FROM rest GROUP BY ALL)
SELECT a.patient_id, {at("a.s")} AS curr_window_start, prev.hr AS prev_trimmed_hr, curr.hr AS curr_trimmed_hr
FROM alerts a LEFT JOIN trimmed prev ON prev.patient_id = a.patient_id AND prev.s = a.s - 120
LEFT JOIN trimmed curr ON curr.patient_id = a.patient_id AND curr.s = a.s
WHERE (prev.hr > 100 AND curr.hr > 100) IS NOT TRUE"""

RUNS_BROKEN_BY_GAPS = f"""{WITH_WINDOWS},
candidates AS (SELECT *, unnest(range(1, 6)) AS n_blind FROM windows WHERE is_breach)
SELECT curr.patient_id, {at("prev.s")} AS prev_window_start, {at("curr.s")} AS curr_window_start, n_blind,
       n_blind - count(inside.s) AS n_empty, curr.avg_hr
FROM candidates curr
JOIN windows prev ON prev.patient_id = curr.patient_id AND prev.s = curr.s - 120 * (n_blind + 1) AND prev.is_breach
LEFT JOIN windows inside ON inside.patient_id = curr.patient_id AND inside.s > prev.s AND inside.s < curr.s
GROUP BY curr.patient_id, prev.s, curr.s, n_blind, curr.avg_hr HAVING count(*) FILTER (NOT isnan(inside.avg_hr)) = 0"""

THRESHOLD_SWEEP = f"""{WITH_WINDOWS},
thresholds AS (SELECT unnest(range(80, 141, 5))::INTEGER AS threshold),
grid AS (SELECT threshold, unnest(range(1, 6))::INTEGER AS consecutive FROM thresholds),
breaches AS (
    SELECT threshold, patient_id, s - 120 * row_number() OVER (PARTITION BY threshold, patient_id ORDER BY s) AS run
    FROM windows JOIN thresholds ON avg_hr > threshold WHERE NOT isnan(avg_hr)
),
runs AS (SELECT threshold, patient_id, run, count(*) AS k FROM breaches GROUP BY ALL)
SELECT grid.threshold, consecutive, count(k) AS n_episodes, coalesce(sum(k - consecutive + 1), 0)::BIGINT AS n_alerts,
       count(DISTINCT patient_id) AS n_patients
FROM grid LEFT JOIN runs ON runs.threshold = grid.threshold AND k >= consecutive GROUP BY ALL"""

THRESHOLD_FOR_ALERT_BUDGET = f"""{WITH_WINDOWS},
pairs AS (
    SELECT least(prev.avg_hr, curr.avg_hr) AS level
    FROM windows curr JOIN windows prev ON prev.patient_id = curr.patient_id AND prev.s = curr.s - 120
    WHERE isfinite(prev.avg_hr) AND isfinite(curr.avg_hr)
),
levels AS (
    SELECT DISTINCT level, rank() OVER (ORDER BY level DESC) - 1 AS n_alerts, count(*) OVER () AS n_pairs FROM pairs
),
options AS (SELECT unnest([1, 5, 10, 50, 100]) AS budget_per_mille, level AS threshold, n_alerts, n_pairs FROM levels)
SELECT * FROM options WHERE n_alerts * 1000 <= n_pairs * budget_per_mille
QUALIFY threshold = min(threshold) OVER (PARTITION BY budget_per_mille)"""

SLIDING_VERSUS_TUMBLING = f"""WITH {READINGS_CTE},
members AS (SELECT patient_id, heart_rate, {period_start("us", 30)} - unnest([0, 30, 60, 90]) AS start_s FROM readings),
sliding AS (
    SELECT patient_id, start_s, start_s % 120 = 0 AS is_tumbling,
           avg(heart_rate) > 100 AND NOT isnan(avg(heart_rate)) AS is_breach
    FROM members GROUP BY patient_id, start_s
)
SELECT w.patient_id, count(*) FILTER (w.is_breach AND w.is_tumbling) AS n_tumbling_breaches,
       count(*) FILTER (w.is_breach) AS n_sliding_breaches,
       count(*) FILTER (w.is_breach AND w.is_tumbling AND far.is_breach) AS n_tumbling_alerts,
       count(*) FILTER (w.is_breach AND near.is_breach) AS n_sliding_alerts
FROM sliding w LEFT JOIN sliding near ON near.patient_id = w.patient_id AND near.start_s = w.start_s - 30
LEFT JOIN sliding far ON far.patient_id = w.patient_id AND far.start_s = w.start_s - 120
GROUP BY w.patient_id"""

WATERMARK_TUNING = f"""WITH {READINGS_CTE}, {_arrivals_sql("[0, 30, 60, 120, 240, 600, 3600]")},
losses AS (
    SELECT delay_seconds, patient_id, s, count(*) AS n, count(*) FILTER (is_late) AS late FROM arrivals GROUP BY ALL
)
SELECT delay_seconds, coalesce(sum(n), 0)::BIGINT AS n_readings, coalesce(sum(late), 0)::BIGINT AS n_late,
       count(*) FILTER (late > 0) AS n_windows_hit, count(*) FILTER (late = n) AS n_windows_lost
FROM (SELECT unnest([0, 30, 60, 120, 240, 600, 3600]) AS delay_seconds) LEFT JOIN losses USING (delay_seconds)
GROUP BY delay_seconds"""

LATE_DATA_ALERT_AUDIT = f"""{WITH_ALERTS}, {_LIVE_ALERTS_CTES}
SELECT patient_id, {at("s")} AS curr_window_start,
       CASE WHEN live.n IS NULL THEN 'missed' WHEN complete.n IS NULL THEN 'spurious' ELSE 'changed' END AS finding,
       complete.avg_hr AS full_avg_hr, live.avg_hr AS live_avg_hr
FROM alerts complete FULL JOIN live_alerts live USING (patient_id, s)
WHERE finding <> 'changed' OR (complete.avg_hr <> live.avg_hr AND abs(complete.avg_hr - live.avg_hr) > 1e-6)"""

ALERT_LATENCY = f"""WITH {READINGS_CTE}, {_LIVE_ALERTS_CTES}
SELECT patient_id, {at("s")} AS curr_window_start, make_timestamp(closed_us) AS emitted_at,
       (closed_us - (s + 120) * 1000000) / 1e6 AS latency_seconds
FROM live_alerts JOIN (SELECT DISTINCT s, closed_us FROM arrivals) USING (s)"""

FAST_CLOCK_DAMAGE = f"""WITH {READINGS_CTE},
led AS (
    SELECT *, max({{'second': {period_start("us", 1)}, 'earliness': -received_us, 'lowness': -patient_id::HUGEINT}})
                  OVER (ORDER BY received_us RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS leader
    FROM readings
),
charges AS (
    SELECT (-leader.lowness)::BIGINT AS patient_id, count(*) AS n FROM led
    WHERE leader.second >= s + 360 AND received_us < (s + 360) * 1000000 GROUP BY 1
)
SELECT patient_id, count(*) AS n_ahead, max(us - received_us) / 1e6 AS max_lead_seconds,
       coalesce(any_value(n), 0) AS n_made_late
FROM readings LEFT JOIN charges USING (patient_id) WHERE us > received_us GROUP BY patient_id"""
