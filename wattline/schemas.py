"""Declared schemas of the source and analytics tables.

Schemas are never inferred: every reader passes one of these, and every
writer selects its columns by name in this order.
"""

from pyspark.sql import types as T

STR, INT, LONG, DBL = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
NTZ, DATE, BOOL, BIN = T.TimestampNTZType(), T.DateType(), T.BooleanType(), T.BinaryType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# A cleaned reading, the input of all analytics.
READING = _schema(("lcl_id", STR), ("reading_datetime", NTZ), ("kwh", DBL))

# The raw readings table: readings plus the time each row was appended.
RAW_READINGS = _schema(("lcl_id", STR), ("reading_datetime", NTZ), ("kwh", DBL),
                       ("ingested_at", NTZ))

# Exported CSV files as a table of text lines.
CSV_LINES = _schema(("file_name", STR), ("line_no", LONG), ("line", STR))

# Message envelopes as a stream broker delivers them.
MESSAGE_ENVELOPE = _schema(("key", BIN), ("value", BIN), ("partition", INT),
                           ("offset", LONG), ("timestamp", T.TimestampType()))

# The JSON body of one message.
MESSAGE_VALUE = _schema(("household_id", STR), ("timestamp", STR),
                        ("energy_consumption", DBL))

HOURLY = _schema(("reading_hour", NTZ), ("year", INT), ("month", INT), ("day", INT),
                 ("hour", INT), ("day_of_week", INT), ("is_weekend", INT),
                 ("total_kwh", DBL), ("avg_kwh", DBL), ("min_kwh", DBL), ("max_kwh", DBL),
                 ("reading_count", LONG), ("household_count", LONG))

DAILY = _schema(("reading_date", DATE), ("year", INT), ("month", INT), ("day", INT),
                ("day_of_week", INT), ("day_name", STR), ("is_weekend", INT),
                ("total_kwh", DBL), ("avg_kwh", DBL), ("min_kwh", DBL), ("max_kwh", DBL),
                ("reading_count", LONG), ("household_count", LONG), ("peak_hour", INT))

MONTHLY = _schema(("year", INT), ("month", INT), ("month_name", STR), ("season", STR),
                  ("total_kwh", DBL), ("avg_daily_kwh", DBL), ("avg_kwh", DBL),
                  ("min_kwh", DBL), ("max_kwh", DBL), ("reading_count", LONG),
                  ("household_count", LONG))

HOUSEHOLD = _schema(("lcl_id", STR), ("first_reading", NTZ), ("last_reading", NTZ),
                    ("days_active", LONG), ("total_kwh", DBL), ("avg_kwh_per_reading", DBL),
                    ("avg_daily_kwh", DBL), ("min_kwh", DBL), ("max_kwh", DBL),
                    ("reading_count", LONG), ("consumer_tier", STR))

ANOMALY = _schema(("lcl_id", STR), ("reading_datetime", NTZ), ("kwh", DBL),
                  ("expected_kwh", DBL), ("baseline_std", DBL), ("z_score", DBL),
                  ("anomaly_method", STR), ("severity", STR), ("detected_at", NTZ))

FORECAST = _schema(("forecast_date", DATE), ("actual_kwh", DBL), ("forecast_kwh", DBL),
                   ("lower_bound", DBL), ("upper_bound", DBL), ("model_name", STR),
                   ("generated_at", NTZ))

KPI = _schema(("total_readings", LONG), ("total_households", LONG),
              ("total_consumption_kwh", DBL), ("avg_consumption_kwh", DBL),
              ("min_reading_date", NTZ), ("max_reading_date", NTZ), ("total_anomalies", LONG))

# Daily outdoor temperature per region, and the region of each household.
WEATHER = _schema(("region", STR), ("weather_date", DATE), ("mean_temp_c", DBL))
HOUSEHOLD_SITES = _schema(("lcl_id", STR), ("region", STR))

# Schemas of the source tables by file name.
SOURCE_TABLES = {
    "meter_readings": RAW_READINGS,
    "csv_lines": CSV_LINES,
    "meter_messages": MESSAGE_ENVELOPE,
    "forecast_store": FORECAST,
    "daily_store": DAILY,
    "weather": WEATHER,
    "household_sites": HOUSEHOLD_SITES,
}

# The seven analytics tables, their schemas and the stored name of each.
ANALYTICS_TABLES = {
    "raw_smart_meter_events": RAW_READINGS,
    "hourly_energy_consumption": HOURLY,
    "daily_energy_consumption": DAILY,
    "monthly_energy_consumption": MONTHLY,
    "household_energy_summary": HOUSEHOLD,
    "energy_anomalies": ANOMALY,
    "energy_forecast": FORECAST,
}


def conform(df, schema: T.StructType):
    """Select the schema's columns by name, cast to the declared types."""
    from pyspark.sql import functions as F
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
