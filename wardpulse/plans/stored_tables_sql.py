"""DuckDB SQL for the expected final state of the stored tables."""

from wardpulse.plans.shared_sql import (
    READINGS_CTE,
    at,
    rounded_average_sql,
    period_start,
)

WINDOW_TABLE_MERGE = f"""WITH {READINGS_CTE}
SELECT patient_id, {at("s")} AS window_start, avg(heart_rate) AS avg_hr, count(*) AS n,
       count(DISTINCT delivery_no) AS n_deliveries, max(delivery_no) AS last_delivery
FROM readings GROUP BY ALL"""

ALERT_TABLE_REPAIR = f"""WITH {READINGS_CTE},
steps AS (
    SELECT delivery_no AS step, lead(delivery_no) OVER (ORDER BY delivery_no) AS next_step FROM readings GROUP BY 1
),
breaches AS (
    SELECT step, next_step, patient_id, s, avg(heart_rate) AS avg_hr FROM readings JOIN steps ON delivery_no <= step
    GROUP BY ALL HAVING avg_hr > 100 AND NOT isnan(avg_hr)
),
states AS (
    SELECT curr.* REPLACE ({rounded_average_sql("curr.avg_hr")} AS avg_hr) FROM breaches curr
    JOIN breaches prev ON prev.step = curr.step AND prev.patient_id = curr.patient_id AND prev.s = curr.s - 120
),
before AS (SELECT next_step AS step, patient_id, s, avg_hr AS old_avg_hr FROM states WHERE next_step IS NOT NULL)
SELECT step AS delivery_no, patient_id, {at("s")} AS curr_window_start,
       CASE WHEN old_avg_hr IS NULL THEN 'insert' WHEN avg_hr IS NULL THEN 'delete' ELSE 'update' END AS change_kind,
       old_avg_hr, avg_hr AS new_avg_hr
FROM states FULL JOIN before USING (step, patient_id, s) WHERE old_avg_hr IS DISTINCT FROM avg_hr"""

READING_CORRECTIONS_UPSERT = f"""WITH {READINGS_CTE}
SELECT patient_id, make_timestamp(us) AS event_time, heart_rate, make_timestamp(received_us) AS received_at, reading_id,
       count(DISTINCT reading_id) OVER (PARTITION BY patient_id, us) AS n_versions
FROM readings QUALIFY row_number() OVER (PARTITION BY patient_id, us ORDER BY received_us DESC, reading_id DESC) = 1"""

READING_RETENTION = f"""WITH {READINGS_CTE},
hours AS (
    SELECT patient_id, {period_start("us", 3600)} AS h, CASE WHEN isfinite(heart_rate) THEN heart_rate END AS rate,
           (h + 3600 + 86400) * 1000000 <= (SELECT max(received_us) FROM readings) AS is_expired
    FROM readings
)
SELECT patient_id, {at("h")} AS hour_start, CASE WHEN is_expired THEN 'summary' ELSE 'raw' END AS tier,
       count(*) AS n_rows, count(rate) AS n_rates, avg(rate) AS mean_hr, min(rate) AS min_hr, max(rate) AS max_hr
FROM hours GROUP BY ALL"""
