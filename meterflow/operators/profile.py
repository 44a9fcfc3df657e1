"""Table profiles that guide cleaning and modelling: missing values, ranges, correlations, types."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, TimestampNTZType, TimestampType

from meterflow.functions import epoch_micros


def _is_floating(dtype) -> bool:
    return isinstance(dtype, (DoubleType, FloatType))


def missing_report(df: DataFrame) -> DataFrame:
    """Per column: rows that are NULL (or NaN), their share of all rows, ranked most-missing first."""
    total = F.count(F.lit(1))
    aggs = [total.alias("_n")]
    for field in df.schema.fields:
        miss = F.col(field.name).isNull()
        if _is_floating(field.dataType):
            miss = miss | F.isnan(field.name)
        aggs.append(F.count_if(miss).alias(field.name))
    counts = df.agg(*aggs)
    pairs = ", ".join(f"'{f.name}', `{f.name}`" for f in df.schema.fields)
    long = counts.select("_n", F.expr(f"stack({len(df.schema.fields)}, {pairs}) AS (column_name, missing)"))
    rank = Window.orderBy(F.desc("missing"), "column_name")
    return long.select(
        "column_name",
        F.col("missing").cast("long").alias("missing"),
        F.try_divide(F.col("missing") * 100.0, F.col("_n")).alias("share_pct"),
        F.row_number().over(rank).cast("int").alias("rank_no"),
    )


def column_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows, non-NULL count, minimum and maximum per column (timestamps as epoch micro-seconds)."""
    values = []
    for c in columns:
        dtype = df.schema[c].dataType
        if isinstance(dtype, TimestampNTZType):
            values.append(epoch_micros(c).cast("double").alias(c))
        elif isinstance(dtype, TimestampType):
            values.append(F.unix_micros(c).cast("double").alias(c))
        else:
            values.append(F.col(c).cast("double").alias(c))
    numeric = df.select(*values)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in columns:
        aggs += [F.count(c).alias(f"{c}__n"), F.min(c).alias(f"{c}__lo"), F.max(c).alias(f"{c}__hi")]
    one = numeric.agg(*aggs)
    pairs = ", ".join(f"'{c}', `{c}__n`, `{c}__lo`, `{c}__hi`" for c in columns)
    return one.select(
        F.col("_rows").alias("rows"),
        F.expr(f"stack({len(columns)}, {pairs}) AS (column_name, non_null, min_value, max_value)"),
    ).select("column_name", "rows", F.col("non_null").cast("long").alias("non_null"), "min_value", "max_value")


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r of every pair (strict lower triangle: ``col_a`` later in ``columns`` than ``col_b``).

    Each pair uses the rows where both are non-NULL. All pairs come from one aggregation of
    co-moments; ``r`` is NULL for fewer than two rows or a constant column, never an error.
    """
    pairs = [(columns[i], columns[j]) for i in range(len(columns)) for j in range(i)]
    aggs = []
    for k, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        x, y = F.when(both, F.col(a)), F.when(both, F.col(b))
        aggs += [
            F.count(x).alias(f"n{k}"),
            F.regr_sxy(y, x).alias(f"sxy{k}"),
            F.regr_sxx(y, x).alias(f"sxx{k}"),
            F.regr_syy(y, x).alias(f"syy{k}"),
            # Rounding can leave a constant column a tiny variance, so its range decides.
            ((F.min(x) < F.max(x)) & (F.min(y) < F.max(y))).alias(f"varies{k}"),
        ]
    one = df.agg(*aggs)
    rows = ", ".join(f"'{a}', '{b}', n{k}, sxy{k}, sxx{k}, syy{k}, varies{k}" for k, (a, b) in enumerate(pairs))
    long = one.select(F.expr(f"stack({len(pairs)}, {rows}) AS (col_a, col_b, pairs_n, sxy, sxx, syy, varies)"))
    denom = F.sqrt(F.col("sxx") * F.col("syy"))
    r = F.when((F.col("pairs_n") >= 2) & F.col("varies") & (F.col("sxx") > 0) & (F.col("syy") > 0),
               F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.try_divide(F.col("sxy"), denom))))
    return long.select("col_a", "col_b", F.col("pairs_n").cast("long").alias("pairs_n"), r.alias("r"))


def redundant_pairs(corr: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Pairs with ``|r| >= threshold``: drop the later column (``col_a``), keep the earlier one."""
    return corr.where(F.abs("r") >= threshold).select(
        F.col("col_a").alias("drop_column"), F.col("col_b").alias("keep_column"), "r"
    )


_INT_TYPES = [("tinyint", -(2 ** 7), 2 ** 7 - 1), ("smallint", -(2 ** 15), 2 ** 15 - 1),
              ("int", -(2 ** 31), 2 ** 31 - 1), ("bigint", -(2 ** 63), 2 ** 63 - 1)]


def narrow_types(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per numeric column: min and max (NULL and NaN skipped) and the narrowest type that holds them.

    Integer columns take the first integer type whose range strictly contains both ends. Floating
    columns keep their type; a column without values keeps its own type.
    """
    fields = [f for f in df.schema.fields if isinstance(f.dataType, NumericType)
              and (columns is None or f.name in columns)]
    aggs = []
    for f in fields:
        v = F.when(~F.isnan(f.name), F.col(f.name)) if _is_floating(f.dataType) else F.col(f.name)
        aggs += [F.min(v).cast("double").alias(f"{f.name}__lo"), F.max(v).cast("double").alias(f"{f.name}__hi")]
    one = df.agg(*aggs)
    pairs = ", ".join(f"'{f.name}', '{f.dataType.simpleString()}', {int(_is_floating(f.dataType))}, "
                      f"`{f.name}__lo`, `{f.name}__hi`" for f in fields)
    long = one.select(F.expr(f"stack({len(fields)}, {pairs}) AS (column_name, own_type, floating, lo, hi)"))
    pick = F.lit(None).cast("string")
    for name, low, high in reversed(_INT_TYPES):
        pick = F.when((F.col("lo") > low) & (F.col("hi") < high), F.lit(name)).otherwise(pick)
    narrow = (
        F.when(F.col("lo").isNull(), F.col("own_type"))
        .when(F.col("floating") == 1, F.col("own_type"))
        .otherwise(F.coalesce(pick, F.col("own_type")))
    )
    return long.select("column_name", F.col("lo").alias("min_value"), F.col("hi").alias("max_value"),
                       narrow.alias("narrow_type"))
