"""Disaggregation jobs: minute grids, mains, top meters, sections, appliance models, storing and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.disaggregation import models as dm
from meterflow.disaggregation import power as dp
from meterflow.functions import clip_negative, floor_time
from meterflow.jobs.common import clean_meter
from meterflow.operators.metrics import confusion_and_errors, on_off_scores
from meterflow.session import new_output_dir
from meterflow.sources.meters import valid_loads
from meterflow.sources.power import meters_dimension, power_readings
from meterflow.sources.tables import read_table

MIN_SECTION_MINUTES = 100
SAMPLE_PERIOD_S = 60
OUT_COLUMNS = ["building", "meter", "minute", "mains_w", "estimate_w"]


def _inputs(spark: SparkSession, data_dir: str):
    meters = meters_dimension(read_table(spark, data_dir, "submeters"))
    readings = power_readings(read_table(spark, data_dir, "submeter_power"), read_table(spark, data_dir, "submeters"))
    return readings, meters


def power_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sub-meter on a one-minute grid; empty minutes stay NULL."""
    readings, _ = _inputs(spark, data_dir)
    return dp.resample_minutes(readings)


def mains_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-building power per minute, the sum of the mains legs."""
    readings, meters = _inputs(spark, data_dir)
    return dp.mains_minutes(readings, meters)


def top_appliance_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per building the five sub-meters with the most energy in the training window."""
    readings, _ = _inputs(spark, data_dir)
    return dp.top_meters(readings)


def top_meter_group_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per building and minute the summed power of its five top meters (a stand-in whole-house signal)."""
    readings, _ = _inputs(spark, data_dir)
    return dp.group_power(readings, dp.top_meters(readings))


def mains_peak_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """The peak mains minute value of the training window over all buildings."""
    readings, meters = _inputs(spark, data_dir)
    return dp.peak_scale(dp.mains_minutes(readings, meters))


def _mains_points(readings: DataFrame) -> DataFrame:
    return readings.where(F.col("is_mains") & F.col("power_w").isNotNull()).select("building", "ts").distinct()


def good_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sections of each building's mains recording without a gap over 60 seconds."""
    readings, _ = _inputs(spark, data_dir)
    return dp.good_sections(_mains_points(readings)).select(
        "building", "section_no", "start_ts", "end_ts", "readings")


def balanced_building_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equally many aligned training minutes from each building, for one cross-building model."""
    readings, meters = _inputs(spark, data_dir)
    return dp.balanced_pool(dp.aligned_pairs(readings, meters))


def _peak(readings: DataFrame, meters: DataFrame) -> float | None:
    """The pooled training peak: one scalar, collected once to scale every model input."""
    return dp.peak_scale(dp.mains_minutes(readings, meters)).collect()[0]["peak_w"]


def _test_rows(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Test-window mains minutes of buildings with a target meter."""
    mains = dp.from_(dp.mains_minutes(readings, meters), "minute")
    return mains.join(dp.target_meters(meters), "building").select("building", "meter", "minute", "mains_w")


def fit_disaggregator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per building a binned mains-to-dishwasher curve, applied over the test window."""
    readings, meters = _inputs(spark, data_dir)
    peak = _peak(readings, meters)
    pairs = dp.before(dp.aligned_pairs(readings, meters), "minute")
    model = dm.fit_binned(pairs, peak, ["building"])
    est = dm.apply_binned(_test_rows(readings, meters), model, peak, ["building"])
    return est.select("building", "meter", "minute", "mains_w", clip_negative(F.coalesce("binned_w", F.lit(0.0))).alias("estimate_w"))


def stacked_disaggregator(spark: SparkSession, data_dir: str, trees: int = 20) -> DataFrame:
    """Two frozen members (binned mean per building, boosted trees) under a non-negative linear head."""
    readings, meters = _inputs(spark, data_dir)
    peak = _peak(readings, meters)
    pairs = dp.before(dp.aligned_pairs(readings, meters), "minute").withColumn("_b", F.col("building").cast("double")).cache()
    binned = dm.fit_binned(pairs, peak, ["building"])
    tree = dm.fit_trees(pairs.withColumnRenamed("_b", "_bid"), peak, max_iter=trees, features=["_bid"])
    members = ["binned_w", "trees_w"]
    train = dm.apply_trees(dm.apply_binned(pairs.withColumnRenamed("_b", "_bid"), binned, peak, ["building"]), tree, peak,
                           features=["_bid"])
    intercept, weights = dm.fit_nonnegative_head(train.na.fill(0.0, members), members)
    rows = _test_rows(readings, meters).withColumn("_bid", F.col("building").cast("double"))
    est = dm.apply_trees(dm.apply_binned(rows, binned, peak, ["building"]), tree, peak, features=["_bid"])
    est = est.na.fill(0.0, members)
    pairs.unpersist()
    return est.select("building", "meter", "minute", "mains_w", dm.head_estimate(intercept, weights, members).alias("estimate_w"))


def _cross_model(readings: DataFrame, meters: DataFrame):
    peak = _peak(readings, meters)
    pool = dp.balanced_pool(dp.aligned_pairs(readings, meters)).withColumn("_all", F.lit(1))
    return dm.fit_binned(pool, peak, ["_all"]), peak


def cross_building_model(spark: SparkSession, data_dir: str) -> tuple[DataFrame, float | None]:
    """The dishwasher curve of all buildings, as a small table, and the peak that scales its input."""
    return _cross_model(*_inputs(spark, data_dir))


def estimate_with_curve(rows: DataFrame, model: DataFrame, peak: float | None) -> DataFrame:
    """Add ``estimate_w``, the curve's value at each row's ``mains_w``, 0 if there is no curve."""
    est = dm.apply_binned(rows.withColumn("_all", F.lit(1)), model, peak, ["_all"])
    return est.withColumn("estimate_w", clip_negative(F.coalesce("binned_w", F.lit(0.0)))).drop("_all", "binned_w")


def cross_building_disaggregator(spark: SparkSession, data_dir: str) -> DataFrame:
    """One dishwasher curve for all buildings, trained on a balanced pool and the pooled peak scale."""
    readings, meters = _inputs(spark, data_dir)
    model, peak = _cross_model(readings, meters)
    return estimate_with_curve(_test_rows(readings, meters), model, peak).select(*OUT_COLUMNS)


def _kept_sections(readings: DataFrame, meters: DataFrame) -> DataFrame:
    points = dp.from_(_mains_points(readings), "ts").join(dp.target_meters(meters), "building", "left_semi")
    sections = dp.good_sections(points)
    first, last = floor_time("start_ts", 60), floor_time("end_ts", 60)
    spans = sections.select(
        "building", "section_no", first.alias("first_minute"), last.alias("last_minute"),
        ((F.timestamp_diff("MINUTE", first, last)) + 1).cast("int").alias("minutes"),
    )
    return spans.where(F.col("minutes") >= MIN_SECTION_MINUTES).withColumn(
        "sample_period_s", F.lit(SAMPLE_PERIOD_S))


def disaggregation_run_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept test-window sections per building with their time frames and the sample period."""
    readings, meters = _inputs(spark, data_dir)
    return _kept_sections(readings, meters)


def _section_estimates(readings: DataFrame, meters: DataFrame) -> DataFrame:
    model, peak = _cross_model(readings, meters)
    kept = _kept_sections(readings, meters)
    minutes = kept.select("building", F.explode(F.sequence("first_minute", "last_minute",
                                                              F.expr("INTERVAL 1 MINUTE"))).alias("minute"))
    mains = dp.mains_minutes(readings, meters)
    rows = minutes.join(mains, ["building", "minute"], "left").join(dp.target_meters(meters), "building").select(
        "building", "meter", "minute", F.coalesce("mains_w", F.lit(0.0)).alias("mains_w"))
    return estimate_with_curve(rows, model, peak).select(*OUT_COLUMNS)


STORED = "minute timestamp_ntz, mains_w float, estimate_w float, building long, meter int"


def disaggregate_and_store(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Estimate the dishwasher over kept test-window sections and store estimates and mains as float,
    partitioned by building and meter, with the run metadata beside them."""
    out_dir = out_dir or new_output_dir(spark, "disaggregate_and_store")
    readings, meters = _inputs(spark, data_dir)
    est = _section_estimates(readings, meters)
    stored = est.select("building", "meter", "minute", F.col("mains_w").cast("float").alias("mains_w"),
                        F.col("estimate_w").cast("float").alias("estimate_w"))
    stored.write.mode("append").partitionBy("building", "meter").parquet(f"{out_dir}/estimates")
    _kept_sections(readings, meters).write.mode("append").parquet(f"{out_dir}/metadata")
    back = spark.read.schema(STORED).parquet(f"{out_dir}/estimates")
    return back.select("building", "meter", "minute", F.col("mains_w").cast("double").alias("mains_w"),
                       F.col("estimate_w").cast("double").alias("estimate_w"))


def appliance_on_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """On/off state of every appliance meter per minute, by its own threshold (10 W when unset)."""
    readings, meters = _inputs(spark, data_dir)
    values = dp.minute_values(readings.where(~F.col("is_mains"))).where(F.col("power_w").isNotNull())
    thr = meters.select("building", "meter", F.coalesce("on_threshold", F.lit(dp.DEFAULT_ON_THRESHOLD)).alias("_t"))
    return values.join(thr, ["building", "meter"]).select(
        "building", "meter", "minute", "power_w", (F.col("power_w") >= F.col("_t")).alias("is_on"))


def _scored_with_stand_in(readings: DataFrame, meters: DataFrame, appliance: str = "dishwasher") -> DataFrame:
    """Test-window minute rows of every target meter: truth, and the previous minute's truth as estimate."""
    target = meters.where(F.col("appliance") == appliance).select(
        "building", "meter", F.coalesce("on_threshold", F.lit(dp.DEFAULT_ON_THRESHOLD)).alias("threshold"))
    values = dp.from_(dp.minute_values(readings.join(target, ["building", "meter"], "left_semi")), "minute")
    present = values.where(F.col("power_w").isNotNull())
    bounds = present.groupBy("building", "meter").agg(F.min("minute").alias("_a"), F.max("minute").alias("_b"))
    spine = bounds.select("building", "meter", F.explode(F.sequence("_a", "_b", F.expr("INTERVAL 1 MINUTE"))).alias("minute"))
    rows = spine.join(present.select("building", "meter", "minute", F.col("power_w").alias("truth_w")),
                      ["building", "meter", "minute"], "left")
    w = Window.partitionBy("building", "meter").orderBy("minute")
    return rows.withColumn("estimate_w", F.lag("truth_w").over(w)).join(target, ["building", "meter"])


def _stand_in_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    readings, meters = _inputs(spark, data_dir)
    return confusion_and_errors(_scored_with_stand_in(readings, meters), ["building", "meter"])


def on_off_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of on/off states, previous-minute stand-in estimate against truth."""
    return _stand_in_scores(spark, data_dir).select("building", "meter", "tp", "tn", "fp", "fn")


def on_off_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall, precision, accuracy and F1 of on/off states."""
    return on_off_scores(_stand_in_scores(spark, data_dir)).select(
        "building", "meter", "recall", "precision", "accuracy", "f1")


def energy_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative error in total energy of the estimate against the truth."""
    return _stand_in_scores(spark, data_dir).select("building", "meter", "energy_error")


def disaggregation_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute and root mean squared error of the estimate against the truth."""
    return _stand_in_scores(spark, data_dir).select("building", "meter", "rows", "mae_w", "rmse_w")


def disaggregation_scoring(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole scoring job: store the dishwasher estimates, read them back and score them per building."""
    stored = disaggregate_and_store(spark, data_dir, out_dir)
    readings, meters = _inputs(spark, data_dir)
    target = dp.target_meters(meters).join(meters, ["building", "meter"]).select(
        "building", "meter", F.coalesce("on_threshold", F.lit(dp.DEFAULT_ON_THRESHOLD)).alias("threshold"))
    truth = dp.minute_values(readings.join(target, ["building", "meter"], "left_semi")).select(
        "building", "meter", "minute", F.col("power_w").alias("truth_w"))
    rows = stored.join(truth, ["building", "meter", "minute"], "left").join(target, ["building", "meter"])
    scored = on_off_scores(confusion_and_errors(rows, ["building", "meter"]))
    return scored.select("building", "meter", "tp", "tn", "fp", "fn", "recall", "precision", "accuracy", "f1",
                         "energy_error", "mae_w", "rmse_w")


def home_minutes(clean: DataFrame) -> DataFrame:
    """Watts per home and minute, of minutes with another read one before or after: half-hourly readings are no minutes."""
    loads = valid_loads(clean).groupBy("home_id", floor_time("ts", 60).alias("minute")).agg((F.avg("load_kw") * 1000).alias("mains_w"))
    by_day = Window.partitionBy("home_id", F.to_date("minute")).orderBy("minute")
    apart = lambda other: F.timestamp_diff("MINUTE", other, "minute")
    near = (apart(F.lag("minute").over(by_day)) == 1) | (apart(F.lead("minute").over(by_day)) == -1)
    # A minute at midnight may have its only neighbour in another day, which is looked up by key.
    edge = F.date_format("minute", "HH:mm").isin("00:00", "23:59")
    marked = loads.withColumn("_near", F.coalesce(near, F.lit(False)))
    edges = loads.where(edge).select("home_id", F.col("minute").alias("_other"))
    beyond = F.when(F.date_format("minute", "HH:mm") == "00:00", F.timestamp_add("MINUTE", F.lit(-1), "minute")).otherwise(F.timestamp_add("MINUTE", F.lit(1), "minute"))
    across = marked.where(edge & ~F.col("_near")).withColumn("_other", beyond).join(edges, ["home_id", "_other"], "left_semi")
    return marked.where("_near").select("home_id", "minute", "mains_w").unionByName(across.select("home_id", "minute", "mains_w"))


def home_appliance_estimates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dishwasher energy per day in homes that only have a whole-house meter, by the model of the sub-metered buildings.

    Homes without minute readings give no row. The minute estimates are written under ``out_dir``; they are NULL if no
    building can train the model.
    """
    out_dir = out_dir or new_output_dir(spark, "home_appliance_estimates")
    model, peak = cross_building_model(spark, data_dir)
    rows = home_minutes(clean_meter(spark, data_dir))
    known = peak is not None and not model.isEmpty()
    estimates = estimate_with_curve(rows, model, peak) if known else rows.withColumn("estimate_w", F.lit(None).cast("double"))
    estimates.select("home_id", "minute", "mains_w", "estimate_w").write.mode("errorifexists").parquet(f"{out_dir}/minutes")
    stored = spark.read.schema("home_id string, minute timestamp_ntz, mains_w double, estimate_w double").parquet(f"{out_dir}/minutes")
    return stored.groupBy("home_id", F.to_date("minute").alias("day")).agg(
        F.count(F.lit(1)).cast("int").alias("minutes"), (F.sum("mains_w") / 60000).alias("load_kwh"), (F.sum("estimate_w") / 60000).alias("dishwasher_kwh"))


ENERGY_CURVE = "appliance string, bin int, share double"


def appliance_energy_breakdown(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each building's daily energy by appliance, estimated from its mains alone, beside the metered energy.

    One curve per appliance for all buildings: its mean share of the mains power, by the size of that power. A building's
    estimates of a minute add up to at most its mains power. Those of all appliances are written under ``out_dir``.
    """
    out_dir = out_dir or new_output_dir(spark, "appliance_energy_breakdown")
    readings, meters = _inputs(spark, data_dir)
    mains = dp.mains_minutes(readings, meters).withColumn("bin", F.floor(4 * F.log2(F.greatest("mains_w", F.lit(1.0)))).cast("int"))
    names = readings.where(~F.col("is_mains")).select("building", "meter", "appliance").distinct()
    values = dp.minute_values(readings.where(~F.col("is_mains"))).where("power_w IS NOT NULL").join(names, ["building", "meter"])
    metered = values.groupBy("building", "appliance", "minute").agg(F.sum("power_w").alias("metered_w"))

    # A ratio of sums: the curve then gives back the appliance's energy over the training minutes of each size.
    pairs = dp.before(mains.join(metered, ["building", "minute"]), "minute")
    pairs.groupBy("appliance", "bin").agg(F.greatest(F.try_divide(F.sum("metered_w"), F.sum("mains_w")), F.lit(0.0)).alias("share")) \
        .write.mode("errorifexists").parquet(f"{out_dir}/curves")
    curves = spark.read.schema(ENERGY_CURVE).parquet(f"{out_dir}/curves")
    steps = curves.groupBy("appliance").agg(F.array_sort(F.collect_list(F.struct("bin", "share"))).alias("curve"))

    owned = meters.where(~F.col("is_mains")).select("building", "appliance").distinct()
    rows = dp.from_(mains, "minute").join(owned, "building").join(steps, "appliance", "left")
    below = F.filter("curve", lambda step: step["bin"] <= F.col("bin"))  # the nearest size known below, else the smallest
    share = F.when(F.size(below) > 0, F.element_at(below, -1)["share"]).otherwise(F.get("curve", F.lit(0))["share"])
    shares = rows.withColumn("share", share)
    whole = F.greatest(F.sum("share").over(Window.partitionBy("building", "minute")), F.lit(1.0))
    estimated = shares.withColumn("estimate_w", F.greatest("mains_w", F.lit(0.0)) * F.col("share") / whole)
    estimated.join(metered, ["building", "appliance", "minute"], "left").select("building", "appliance", "minute", "mains_w", "metered_w", "estimate_w") \
        .write.mode("errorifexists").parquet(f"{out_dir}/minutes")
    stored = spark.read.schema("building long, appliance string, minute timestamp_ntz, mains_w double, metered_w double, estimate_w double").parquet(f"{out_dir}/minutes")
    energy = lambda name: F.sum(name) / 60000
    return stored.groupBy("building", F.to_date("minute").alias("day"), "appliance").agg(
        F.count(F.lit(1)).cast("int").alias("minutes"), energy("mains_w").alias("mains_kwh"), F.coalesce(energy("metered_w"), F.lit(0.0)).alias("metered_kwh"),
        energy("estimate_w").alias("estimated_kwh"))
