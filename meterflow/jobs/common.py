"""Inputs shared by several jobs, built from the raw tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.plans.demand import demand_arrays, forecast_arrays
from meterflow.sources.forecasts import clean_forecasts
from meterflow.sources.meters import clean_readings
from meterflow.sources.tables import read_table
from meterflow.sources.weather import clean_weather


def clean_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_readings(read_table(spark, data_dir, "meter_readings"))


def weather_local(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_weather(read_table(spark, data_dir, "weather_hourly"), read_table(spark, data_dir, "homes"))


def forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_forecasts(read_table(spark, data_dir, "load_forecasts"))


def demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (home, period) with the 672-slot ``demand`` and ``observed`` arrays."""
    return demand_arrays(clean_meter(spark, data_dir))


def plan_groups(spark: SparkSession, data_dir: str, arrays: DataFrame | None = None) -> DataFrame:
    """One row per (home, model, period) with a forecast in a period the home has demand in:
    ``demand`` (672 slots), ``forecast`` (681 slots) and ``covered``. ``arrays`` is the demand, if at hand."""
    d = (demand(spark, data_dir) if arrays is None else arrays).select("home_id", "period_start", "demand")
    f = forecast_arrays(forecasts(spark, data_dir))
    return f.join(d, ["home_id", "period_start"]).select(
        "home_id", "model", "period_start", "demand", "forecast", "covered"
    )
