"""Column names and schemas of the input tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine measured fields of a reading, in file order, then the arrival time.
MEASURED_COLUMNS = [
    "timestamp",
    "meter_id",
    "region",
    "consumption_kwh",
    "solar_generation_kwh",
    "ev_charging_kwh",
    "voltage_v",
    "temperature_c",
    "fault_flag",
]
READING_COLUMNS = MEASURED_COLUMNS + ["received_at"]

# Natural key of a reading: one meter, one metered hour.
READING_KEY = ["meter_id", "timestamp"]

# Fault flag codes: 0 is a good reading, 1 a dropout or spike.  Any other value
# (or null) is neither clean nor faulty and makes the row invalid.
FLAG_GOOD = 0
FLAG_FAULTY = 1

MEASURED_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("meter_id", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("consumption_kwh", T.DoubleType()),
        T.StructField("solar_generation_kwh", T.DoubleType()),
        T.StructField("ev_charging_kwh", T.DoubleType()),
        T.StructField("voltage_v", T.DoubleType()),
        T.StructField("temperature_c", T.DoubleType()),
        T.StructField("fault_flag", T.IntegerType()),
    ]
)

READINGS_SCHEMA = T.StructType(
    MEASURED_SCHEMA.fields + [T.StructField("received_at", T.TimestampNTZType())]
)

METERS_SCHEMA = T.StructType(
    [
        T.StructField("meter_id", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("has_solar", T.BooleanType()),
        T.StructField("has_ev", T.BooleanType()),
        T.StructField("contract_kw", T.DoubleType()),
        T.StructField("installed_on", T.DateType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("install_note", T.StringType()),
    ]
)

GRID_REGIONS_SCHEMA = T.StructType(
    [
        T.StructField("region_code", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("area_type", T.StringType()),
        T.StructField("operator_name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("households", T.LongType()),
    ]
)

WEATHER_SCHEMA = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("observed_temperature_c", T.DoubleType()),
        T.StructField("forecast_temperature_c", T.DoubleType()),
    ]
)

# Columns added by the calendar enrichment.
CALENDAR_COLUMNS = ["hour", "day_of_week", "month", "date", "is_weekend"]
