"""Provisioning jobs: demand per planning period, offline/online/horizon plans, tuning and selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.jobs.common import clean_meter, demand, plan_groups
from meterflow.plans import selection, sql
from meterflow.plans.demand import demand_slots as long_demand_slots
from meterflow.plans.demand import hourly_observed_demand
from meterflow.plans.horizon import horizon_plan, with_committed_plan, with_receding_plan
from meterflow.plans.offline import explode_plan, static_capacity_k, with_dynamic_plan, with_static_plan
from meterflow.plans.online import tune_gradient_step, with_gradient_plan
from meterflow.plans.own_forecasts import own_forecast_plans
from meterflow.plans.prices import DEFAULT_PRICES
from meterflow.session import checkpoint_root, new_output_dir
from meterflow.sources.tables import read_table

PERIOD = ["home_id", "period_start"]
GROUP = ["home_id", "model", "period_start"]


def demand_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half-hourly demand per home over two-week planning periods (every slot of included periods)."""
    return long_demand_slots(demand(spark, data_dir))


def fleet_static_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per home, the cheapest constant capacity over its observed hours, and its cost."""
    hourly = hourly_observed_demand(clean_meter(spark, data_dir))
    planned = with_static_plan(hourly)
    return planned.select(
        "home_id", F.size("demand").cast("int").alias("hours"), "capacity_kw", F.col("static_cost").alias("cost")
    )


def static_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best constant reservation per home and period, and its cost."""
    planned = with_static_plan(demand(spark, data_dir))
    return planned.select(*PERIOD, "capacity_kw", F.col("static_cost").alias("cost"))


def static_plan_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Constant reservation from an approximate order statistic (a mergeable quantile sketch).

    The capacity is ``percentile_approx`` of the period's slot demands at the rank of the exact
    static plan; the cost is exact for that capacity.
    """
    arrays = demand(spark, data_dir)
    slots = long_demand_slots(arrays)
    n = 672
    k = F.expr(static_capacity_k(str(n)))
    q = (F.lit(n) - k + F.lit(1)) / F.lit(n)
    approx = slots.groupBy(*PERIOD).agg(
        F.percentile_approx("demand_kw", q, accuracy).alias("_q")
    )
    joined = arrays.join(approx, PERIOD).withColumn("capacity_kw", F.greatest(F.col("_q"), F.lit(0.0)))
    cost = sql.constant_plan_cost("capacity_kw", "demand")
    return joined.select(*PERIOD, "capacity_kw", F.expr(cost).alias("cost"))


def plan_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost of reserving exactly each delivered forecast, per home, model and period."""
    groups = plan_groups(spark, data_dir)
    x = "slice(forecast, 1, 672)"
    return groups.select(*GROUP, F.col("covered").cast("int").alias("covered"),
                         F.expr(sql.plan_cost(x, "demand")).alias("cost"))


def dynamic_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheapest slot-by-slot reservation in hindsight, per home, period and slot."""
    planned = with_dynamic_plan(demand(spark, data_dir))
    return explode_plan(planned, PERIOD, "dynamic_x", ["dynamic_cost"]).withColumnRenamed("dynamic_cost", "plan_cost")


def dynamic_plan_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The offline dynamic plan with the original one-slot misalignment, for earlier published costs."""
    planned = with_dynamic_plan(demand(spark, data_dir), aligned=False)
    return explode_plan(planned, PERIOD, "dynamic_x", ["dynamic_cost"]).withColumnRenamed("dynamic_cost", "plan_cost")


def gradient_plan(spark: SparkSession, data_dir: str, step: float = 0.017) -> DataFrame:
    """Online gradient reservation per home, period and slot, with the whole plan's cost."""
    planned = with_gradient_plan(demand(spark, data_dir), step)
    return explode_plan(planned, PERIOD, "gradient_x", ["gradient_cost"]).withColumnRenamed(
        "gradient_cost", "plan_cost")


def gradient_cost_compat(spark: SparkSession, data_dir: str, step: float = 0.017) -> DataFrame:
    """The gradient plan's cost under the original formula beside the standard cost."""
    planned = with_gradient_plan(demand(spark, data_dir), step)
    compat = sql.plan_cost_switch_in_shortfall("gradient_x", "demand")
    return planned.select(*PERIOD, F.expr(compat).alias("cost_compat"), F.col("gradient_cost").alias("cost_standard"))


def gradient_step_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gradient step in 0.0001..0.1 with the lowest plan cost, per home and period."""
    return tune_gradient_step(demand(spark, data_dir))


def receding_plan(spark: SparkSession, data_dir: str, horizon: int = 3) -> DataFrame:
    """Receding-horizon reservation (W = 3) per home, model, period and slot, costed against demand."""
    planned = with_receding_plan(plan_groups(spark, data_dir), horizon)
    return explode_plan(planned, GROUP, "receding_x", ["receding_cost"]).withColumnRenamed("receding_cost", "cost")


def committed_plan(spark: SparkSession, data_dir: str, horizon: int = 10, commitment: int = 9) -> DataFrame:
    """Committed-horizon reservation (W = 10, v = 9) per home, model, period and slot."""
    planned = with_committed_plan(plan_groups(spark, data_dir), horizon, commitment)
    return explode_plan(planned, GROUP, "committed_x", ["committed_cost"]).withColumnRenamed("committed_cost", "cost")


def horizon_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receding plans for W = 1..10 and committed plans for W = 10, v = 1..10, with the cheapest marked."""
    groups = plan_groups(spark, data_dir)
    grid = F.array(
        *[F.struct(F.lit("receding").alias("policy"), F.lit(w).alias("horizon"), F.lit(1).alias("commitment"))
          for w in range(1, 11)],
        *[F.struct(F.lit("committed").alias("policy"), F.lit(10).alias("horizon"), F.lit(v).alias("commitment"))
          for v in range(1, 11)],
    )
    rows = groups.select(*GROUP, "demand", "forecast", F.explode(grid).alias("_g")).select(
        *GROUP, "demand", "forecast", "_g.*")
    rows = rows.withColumn("_x", horizon_plan("forecast", "horizon", "commitment"))
    costed = rows.select(*GROUP, "policy", "horizon", "commitment", F.expr(sql.plan_cost("_x", "demand")).alias("cost"))
    group = Window.partitionBy(*GROUP, "policy")
    best = F.min("cost").over(group)
    param = F.when(F.col("policy") == "receding", F.col("horizon")).otherwise(F.col("commitment"))
    near = F.col("cost") <= best + F.lit(1e-12) * F.abs(best)
    first = F.min(F.when(near, param)).over(group)
    return costed.withColumn("best", param == first)


def price_sensitivity(spark: SparkSession, data_dir: str, horizon: int = 10, commitment: int = 3) -> DataFrame:
    """Committed-plan cost as the shortfall and switching penalties sweep 1..10 (halved when used)."""
    groups = plan_groups(spark, data_dir)
    grid = F.array(
        *[F.struct(F.lit("a").alias("sweep"), F.lit(v).alias("a"), F.lit(4).alias("b")) for v in range(1, 11)],
        *[F.struct(F.lit("b").alias("sweep"), F.lit(4).alias("a"), F.lit(v).alias("b")) for v in range(1, 11)],
    )
    rows = groups.select(*GROUP, "demand", "forecast", F.explode(grid).alias("_g")).select(
        *GROUP, "demand", "forecast", "_g.*"
    )
    rows = rows.withColumn("_ha", F.col("a") / 2.0).withColumn("_hb", F.col("b") / 2.0)
    rows = rows.withColumn("_x", horizon_plan("forecast", horizon, commitment, "_ha", "_hb"))
    cost = sql.plan_cost("_x", "demand", DEFAULT_PRICES.p, "_ha", "_hb")
    return rows.select(*GROUP, "sweep", F.col("a").cast("int").alias("a"), F.col("b").cast("int").alias("b"),
                       F.expr(cost).alias("cost"))


def _demand_policies(arrays: DataFrame) -> DataFrame:
    return with_gradient_plan(with_dynamic_plan(with_static_plan(arrays)))


def decision_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand and each demand-only policy's decision, slot by slot."""
    planned = _demand_policies(demand(spark, data_dir))
    zipped = F.arrays_zip("demand", "dynamic_x", "gradient_x")
    rows = planned.select(*PERIOD, "capacity_kw", F.posexplode_outer(zipped).alias("_i", "_v"))
    return rows.select(
        *PERIOD, (F.col("_i") + 1).cast("int").alias("slot"), F.col("_v.demand").alias("demand_kw"),
        F.col("capacity_kw").alias("static_kw"), F.col("_v.dynamic_x").alias("dynamic_kw"),
        F.col("_v.gradient_x").alias("gradient_kw"),
    )


def _policy_plans(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Long tables of every policy's plan and cost: (home, period, policy, x array, cost)."""
    checkpoint_root(spark)
    # Each policy below reads the demand, and two read the forecasts, so both are worked out once.
    arrays = demand(spark, data_dir).checkpoint()
    planned = _demand_policies(arrays)

    def one(df, policy, x, cost):
        return df.select(*PERIOD, "demand", policy.alias("policy"), x.cast("array<double>").alias("x"),
                         F.col(cost).alias("cost"))

    groups = with_committed_plan(with_receding_plan(plan_groups(spark, data_dir, arrays).checkpoint()))
    parts = [
        one(planned, F.lit("static"), F.array_repeat("capacity_kw", 672), "static_cost"),
        one(planned, F.lit("dynamic"), F.col("dynamic_x"), "dynamic_cost"),
        one(planned, F.lit("gradient"), F.col("gradient_x"), "gradient_cost"),
        one(groups, F.concat(F.lit("receding:"), "model"), F.col("receding_x"), "receding_cost"),
        one(groups, F.concat(F.lit("committed:"), "model"), F.col("committed_x"), "committed_cost"),
    ]
    plans = parts[0]
    for part in parts[1:]:
        plans = plans.unionByName(part)
    return arrays, plans


def policy_regret(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole provisioning job: every policy's cost per home and period and its regret against the
    static and dynamic optima. Writes the demand slots, every plan (long) and the cost table."""
    out_dir = out_dir or new_output_dir(spark, "policy_regret")
    arrays, plans = _policy_plans(spark, data_dir)
    long_demand_slots(arrays).write.mode("errorifexists").parquet(f"{out_dir}/demand_slots")
    plans = plans.checkpoint()
    explode_plan(plans, PERIOD + ["policy"], "x").write.mode("errorifexists").parquet(f"{out_dir}/plans")
    optima = plans.groupBy(*PERIOD).agg(
        F.first(F.when(F.col("policy") == "static", F.col("cost")), ignorenulls=True).alias("_static"),
        F.first(F.when(F.col("policy") == "dynamic", F.col("cost")), ignorenulls=True).alias("_dynamic"),
    )
    rank = Window.partitionBy(*PERIOD).orderBy("cost", "policy")
    costs = plans.select(*PERIOD, "policy", "cost").join(optima, PERIOD).select(
        *PERIOD, "policy", "cost",
        (F.col("cost") - F.col("_static")).alias("regret_static"),
        (F.col("cost") - F.col("_dynamic")).alias("regret_dynamic"),
    ).withColumn("rank_no", F.row_number().over(rank).cast("int"))
    costs.write.mode("errorifexists").parquet(f"{out_dir}/policy_costs")
    return spark.read.parquet(f"{out_dir}/policy_costs")


def window_costs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cost of each policy on every four-slot sliding window, all scored on the same slots, written as a table.

    The selectors below take this table as ``costs``, so that several of them share one.
    """
    out_dir = out_dir or new_output_dir(spark, "window_costs")
    selection.window_costs(plan_groups(spark, data_dir)).write.mode("errorifexists").parquet(f"{out_dir}/window_costs")
    return spark.read.parquet(f"{out_dir}/window_costs")


def vote_selection(spark: SparkSession, data_dir: str, costs: DataFrame | None = None) -> DataFrame:
    """Per home, model and period: window wins per policy and the overall winner."""
    return selection.vote_selection(costs or window_costs(spark, data_dir))


def weight_selection(spark: SparkSession, data_dir: str, costs: DataFrame | None = None) -> DataFrame:
    """Per home, model and period: final policy weights from the running closeness score."""
    return selection.weight_selection(costs or window_costs(spark, data_dir))


def window_selection_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window wins and final weights of each policy by the arithmetic of the first published comparison.

    Plans are scored against the forecast, with the original slot offsets, to compare with published win counts.
    """
    checkpoint_root(spark)
    costs = selection.window_costs(plan_groups(spark, data_dir), shifted=True).checkpoint()
    return selection.vote_selection(costs).join(selection.weight_selection(costs), GROUP)


def selector_comparison(spark: SparkSession, data_dir: str, costs: DataFrame | None = None) -> DataFrame:
    """Total window cost of the vote winner, the weighted mix and the offline optimum, ranked."""
    costs = costs or window_costs(spark, data_dir)
    return selection.selector_comparison(costs, selection.vote_selection(costs), selection.weight_selection(costs))


def receding_cost_against_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receding and committed plan costs against the forecast (as first reported) and against demand."""
    groups = with_committed_plan(with_receding_plan(plan_groups(spark, data_dir)))
    f = "slice(forecast, 1, 672)"
    return groups.select(
        *GROUP,
        F.expr(
            f"stack(2, 'receding', {sql.plan_cost('receding_x', f)}, receding_cost, "
            f"'committed', {sql.plan_cost('committed_x', f)}, committed_cost) "
            "AS (policy, cost_vs_forecast, cost_vs_demand)"
        ),
    )


# Reference SQL (DuckDB) for fleet_static_capacity with prices p = 0.2, a = 2, b = 2: hourly mean
# of valid clean loads per home, the k-th largest as capacity, and the cost of holding it each hour.
FLEET_STATIC_CAPACITY_SQL = """
WITH ranked AS (
  SELECT home_id, ts,
    coalesce(CASE WHEN isnan(use_kw) THEN NULL ELSE use_kw END,
             CASE WHEN isnan(usage_kw) THEN NULL ELSE usage_kw END) AS load_kw,
    row_number() OVER (PARTITION BY home_id, ts ORDER BY reading_id) AS rn
  FROM meter_readings
), hourly AS (
  SELECT home_id, date_trunc('hour', ts) AS hour, avg(load_kw) AS y
  FROM ranked WHERE rn = 1 AND load_kw IS NOT NULL GROUP BY home_id, date_trunc('hour', ts)
), ordered AS (
  SELECT home_id, y, count(*) OVER (PARTITION BY home_id) AS t,
    row_number() OVER (PARTITION BY home_id ORDER BY y DESC) AS r
  FROM hourly
), capacity AS (
  SELECT home_id, max(t) AS t,
    greatest(coalesce(max(CASE WHEN r = floor((t * 0.2 + 2.0) / 2.0) + 1 THEN y END), 0.0), 0.0) AS c
  FROM ordered GROUP BY home_id
)
SELECT c.home_id, CAST(c.t AS INTEGER) AS hours, c.c AS capacity_kw,
  c.t * 0.2 * c.c + 2.0 * sum(greatest(0.0, h.y - c.c)) + 2.0 * c.c AS cost
FROM capacity c JOIN hourly h ON h.home_id = c.home_id
GROUP BY c.home_id, c.t, c.c
"""


def pooled_capacity_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a region's homes pay for capacity reserved each on its own, and for their summed demand, per planning period.

    A region is all homes with one ``utc_offset_hours``, whose slots are the same half-hours. Homes that the homes table
    lacks are left out.
    """
    region = read_table(spark, data_dir, "homes").select("home_id", "utc_offset_hours").distinct()
    single = demand(spark, data_dir).select(*PERIOD, "demand").join(region, "home_id")
    checkpoint_root(spark)
    single = single.checkpoint()
    keys = ["utc_offset_hours", "period_start"]
    costs = lambda arrays: with_dynamic_plan(with_static_plan(arrays)).select(*keys, "capacity_kw", "static_cost", "dynamic_cost")
    total = lambda name: F.sum(name).alias(f"separate_{name}")
    separate = costs(single).groupBy(*keys).agg(F.count(F.lit(1)).cast("int").alias("homes"), total("capacity_kw"), total("static_cost"), total("dynamic_cost"))
    slots = single.select(*keys, F.posexplode("demand").alias("slot", "demand_kw")).groupBy(*keys, "slot").agg(F.sum("demand_kw").alias("demand_kw"))
    in_order = F.array_sort(F.collect_list(F.struct("slot", "demand_kw")))
    pooled = costs(slots.groupBy(*keys).agg(F.transform(in_order, lambda s: s["demand_kw"]).alias("demand")))
    names = ["capacity_kw", "static_cost", "dynamic_cost"]
    both = separate.join(pooled.select(*keys, *[F.col(n).alias(f"pooled_{n}") for n in names]), keys)
    return both.select(*keys, "homes", *[f"{kind}_{n}" for n in names for kind in ("separate", "pooled")])


def forecast_fed_provisioning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receding and committed reservation on the fleet's own slot forecasts, per home, period, policy and slot."""
    checkpoint_root(spark)
    return own_forecast_plans(demand(spark, data_dir))
