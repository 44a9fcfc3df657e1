"""Declared schemas of the raw input tables; tables are never read with an inferred schema."""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields):
    return StructType([StructField(name, typ, True) for name, typ in fields])


# Circuit and channel columns of the raw meter table, in table order.
METER_MEASURES = [
    "use_kw", "usage_kw", "gen_kw", "generation_kw", "grid_kw", "dryer_kw", "washer_kw",
    "house_overall_kw", "phase_a_kw", "phase_b_kw",
]

METER_READINGS = _schema(
    ("reading_id", LongType()),
    ("home_id", StringType()),
    ("ts", TimestampNTZType()),
    *[(m, DoubleType()) for m in METER_MEASURES],
)

HOMES = _schema(
    ("home_id", StringType()),
    ("location_id", StringType()),
    ("utc_offset_hours", IntegerType()),
    ("has_solar", BooleanType()),
    ("cadence_change_at", TimestampNTZType()),
)

# Numeric weather measures, in table order.
WEATHER_MEASURES = [
    "temperature", "apparent_temperature", "dew_point", "humidity", "cloud_cover", "precip_probability",
    "pressure", "wind_speed", "wind_bearing", "precip_intensity", "visibility",
]

WEATHER_HOURLY = _schema(
    ("location_id", StringType()),
    ("time", LongType()),
    ("icon", StringType()),
    ("summary", StringType()),
    ("temperature", DoubleType()),
    ("apparent_temperature", DoubleType()),
    ("dew_point", DoubleType()),
    ("humidity", DoubleType()),
    ("cloud_cover", DoubleType()),
    ("precip_probability", DoubleType()),
    ("pressure", DoubleType()),
    ("wind_speed", DoubleType()),
    ("wind_bearing", DoubleType()),
    ("precip_intensity", DoubleType()),
    ("visibility", DoubleType()),
)

LOAD_FORECASTS = _schema(
    ("home_id", StringType()),
    ("model", StringType()),
    ("target_ts", TimestampNTZType()),
    ("prediction", DoubleType()),
)

SUBMETERS = _schema(
    ("building", LongType()),
    ("meter", IntegerType()),
    ("appliance", StringType()),
    ("is_mains", BooleanType()),
    ("on_threshold", DoubleType()),
)

SUBMETER_POWER = _schema(
    ("building", LongType()),
    ("meter", IntegerType()),
    ("ts", TimestampNTZType()),
    ("power", FloatType()),
)

TABLES = {
    "meter_readings": METER_READINGS,
    "homes": HOMES,
    "weather_hourly": WEATHER_HOURLY,
    "load_forecasts": LOAD_FORECASTS,
    "submeters": SUBMETERS,
    "submeter_power": SUBMETER_POWER,
}
