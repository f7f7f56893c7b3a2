"""Explicit schemas of the inputs and of every table the jobs write."""

from pyspark.sql import types as T

KEYS = ["aircraft_id", "flight_date"]

# Raw inputs, as delivered.
SENSOR_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

AIRCRAFT_UTILIZATION = T.StructType([
    T.StructField("aircraftid", T.StringType()),
    T.StructField("timeid", T.DateType()),
    T.StructField("flighthours", T.DoubleType()),
    T.StructField("flightcycles", T.IntegerType()),
    T.StructField("scheduledoutofservice", T.DoubleType()),
    T.StructField("unscheduledoutofservice", T.DoubleType()),
    T.StructField("delays", T.IntegerType()),
    T.StructField("delayedminutes", T.DoubleType()),
    T.StructField("cancellations", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

MAINTENANCE_EVENTS = T.StructType([
    T.StructField("maintenanceid", T.LongType()),
    T.StructField("aircraftregistration", T.StringType()),
    T.StructField("airport", T.StringType()),
    T.StructField("subsystem", T.StringType()),
    T.StructField("starttime", T.TimestampNTZType()),
    T.StructField("duration", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("reported_at", T.TimestampNTZType()),
])

# The stored daily means keep the positional layout of the original store:
# _1 is the key (registration, day as yyyy-MM-dd text), _2 the mean.
SENSOR_ARCHIVE = T.StructType([
    T.StructField("_1", T.StructType([
        T.StructField("_1", T.StringType()),
        T.StructField("_2", T.StringType()),
    ])),
    T.StructField("_2", T.DoubleType()),
])

# Later deliveries of sensor files, in the order in which they were handed over.
DELIVERIES = ("sensor_delivery_1", "sensor_delivery_2", "sensor_delivery_3")

TABLE_SCHEMAS = {
    **dict.fromkeys(DELIVERIES, SENSOR_FILES),
    "sensor_files": SENSOR_FILES,
    "aircraftutilization": AIRCRAFT_UTILIZATION,
    "maintenanceevents": MAINTENANCE_EVENTS,
    "sensordata_archive": SENSOR_ARCHIVE,
}

# One parsed sensor reading.
READING = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("aircraft_id", T.StringType()),
    T.StructField("flight_date", T.DateType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("series", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

SENSOR_MEANS = T.StructType([
    T.StructField("aircraft_id", T.StringType()),
    T.StructField("flight_date", T.DateType()),
    T.StructField("sensor_avg", T.DoubleType()),
    T.StructField("n_readings", T.LongType()),
])

MATRIX_COLUMNS = [
    "aircraft_id", "flight_date", "flight_hours", "flight_cycles",
    "delayed_minutes", "sensor_avg", "label",
]
SCORING_COLUMNS = [c for c in MATRIX_COLUMNS if c != "label"]

METRICS = T.StructType([
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("test_error", T.DoubleType()),
    T.StructField("weighted_recall", T.DoubleType()),
    T.StructField("recall_0", T.DoubleType()),
    T.StructField("recall_1", T.DoubleType()),
    T.StructField("tp", T.LongType()),
    T.StructField("fp", T.LongType()),
    T.StructField("tn", T.LongType()),
    T.StructField("fn", T.LongType()),
    T.StructField("train_rows", T.LongType()),
    T.StructField("test_rows", T.LongType()),
])
