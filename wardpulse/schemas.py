"""Schemas of the files exchanged between jobs."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StructField,
    StructType,
    TimestampType,
)

# Headers of the two workbook columns read by the preparation job.
PATIENT_HEADER = "Patient Number"
RATE_HEADER = "Heart Rate (bpm)"

# A JSON Lines record in the streaming input folder.
READING = StructType(
    [
        StructField("patient_id", LongType()),
        StructField("heart_rate", DoubleType()),
        StructField("event_time", TimestampType()),
    ]
)

# An ingested reading with its ID, ingestion timestamp and delivery number.
RECORDED_READING = StructType(
    [
        StructField("reading_id", LongType()),
        *READING.fields,
        StructField("received_at", TimestampType()),
        StructField("delivery_no", IntegerType()),
    ]
)

# A readings CSV without timestamps; line order determines event order.
READINGS_CSV = StructType(
    [StructField("patient_id", LongType()), StructField("heart_rate", DoubleType())]
)

# A readings CSV with an explicit row index, so it can be split across files without losing its order.
INDEXED_READINGS_CSV = StructType(
    [StructField("row_idx", LongType()), *READINGS_CSV.fields]
)

# An alert log record.
ALERT = StructType(
    [
        StructField("patient_id", LongType()),
        StructField("prev_window_start", TimestampType()),
        StructField("curr_window_start", TimestampType()),
        StructField("avg_hr", DoubleType()),
    ]
)
