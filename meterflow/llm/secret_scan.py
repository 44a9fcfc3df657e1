"""Finding secrets in texts: fixed patterns, and strings too random to be names.

Three patterns find assigned passwords and tokens, access keys and long hexadecimal strings. Between assignments, any
other long string is judged by two first-order Markov models of characters, one of random strings and one of
ordinary identifiers: it counts as a secret if the first explains it better by more than the odds against a secret.
Everything runs in Spark's own functions. Positions count code points; ends are exclusive.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ASSIGN = r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_LENGTH = 6
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
KINDS = ("assign", "access", "hex", "random")  # order of spans with one start

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
IDENTIFIER = r"[A-Za-z0-9+/_-]{6,}"
LONG_STRING = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}"
ODDS = 1e6  # ordinary long strings for each secret
SAMPLE_DOCS = 1000
MADE_STRINGS = 2000
ASCII = 128


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out only once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def running_sums(values: Column) -> Column:
    """Sums of a non-empty array of int up to and with each place. Blocks of about the root of its size keep long arrays cheap."""

    def sums(some: Column, before: Column) -> Column:
        start = F.struct(before.alias("sum"), F.array().cast("array<int>").alias("all"))
        return F.aggregate(some, start, lambda acc, v: F.struct((acc["sum"] + v).alias("sum"), F.array_append(acc["all"], acc["sum"] + v).alias("all")))["all"]

    size = F.ceil(F.sqrt(F.size(values))).cast("int")
    blocks = F.transform(F.sequence(F.lit(1), F.size(values), size), lambda first: F.slice(values, first, size))
    totals = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda acc, v: acc + v))
    starts = F.concat(F.array(F.lit(0)), sums(totals, F.lit(0)))
    return F.flatten(F.transform(blocks, lambda block, number: sums(block, F.get(starts, number))))


def cut(text: Column, pattern: str) -> Column:
    """The text cut at all matches, from left to right: an array of (gap, match, end), the last one without a match.

    ``gap`` is the text before the match, ``end`` the position after it.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    lengths = lambda parts: F.transform(parts, lambda p: F.length(p["gap"]) + F.coalesce(F.length(p["match"]), F.lit(0)))
    place = lambda part, end: F.struct(part["gap"].alias("gap"), part["match"].alias("match"), end.alias("end"))
    found = once(parts, lambda parts: F.zip_with(parts, once(lengths(parts), running_sums), place))
    whole = F.array(F.struct(text.alias("gap"), F.lit(None).cast("string").alias("match"), F.length(text).alias("end")))
    return F.when(F.regexp_like(text, F.lit(pattern)), found).otherwise(whole)


def spans(parts: Column, kind: str, keep: Callable[[Column], Column] = lambda match: F.lit(True), before: Column | int = 0) -> Column:
    """The kept matches of ``cut`` as an array of (start, kind's place, end), moved by ``before``."""
    found = F.filter(parts, lambda p: p["match"].isNotNull() & keep(p["match"]))
    return F.transform(
        found, lambda p: F.struct((p["end"] - F.length(p["match"]) + before).alias("start"), F.lit(KINDS.index(kind)).alias("kind"), (p["end"] + before).alias("end"))
    )


def labelled_strings(docs: DataFrame, max_docs: int = SAMPLE_DOCS) -> DataFrame:
    """Samples to learn from, as (``value``, ``random``): strings found in at most ``max_docs`` texts.

    Which texts is fixed by a hash of ``doc_id``. Long strings that the fixed patterns find are random, all others are
    ordinary. Since a corpus may hold few secrets or of few kinds, MADE_STRINGS digests are added as random strings, each
    in hexadecimal and in base64, with and without lower case.
    """
    chosen = docs.select(F.col("doc_id").alias("sample_id")).distinct().orderBy(F.xxhash64("sample_id"), "sample_id").limit(max_docs)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id").eqNullSafe(F.col("sample_id")))
    secret = f"{ACCESS}|{HEX}"
    assigned = F.regexp_extract_all("text", F.lit(ASSIGN), F.lit(2))
    random = F.concat(F.regexp_extract_all("text", F.lit(secret), F.lit(0)), F.filter(assigned, lambda v: F.regexp_like(v, F.lit(secret))))
    ordinary = F.regexp_extract_all(F.regexp_replace("text", f"{ASSIGN}|{secret}", " "), F.lit(IDENTIFIER), F.lit(0))
    digest = F.sha2(F.col("id").cast("string"), 256)
    base64 = F.regexp_replace(F.base64(F.unhex(digest)), "=", "")
    numbers = docs.sparkSession.range(MADE_STRINGS)
    made = F.array(digest, F.upper(digest), base64, F.upper(base64))
    return texts.select(F.explode(random).alias("value"), F.lit(True).alias("random")).unionAll(
        texts.select(F.explode(ordinary).alias("value"), F.lit(False).alias("random"))
    ).unionAll(numbers.select(F.explode(made).alias("value"), F.lit(True).alias("random")))


def character_pairs(value: Column) -> Column:
    """Each character of an ASCII string with the one before it, as one number."""
    code = lambda place: F.ascii(F.substring(value, place, F.lit(1)))
    return F.transform(F.sequence(F.lit(2), F.length(value)), lambda i: code(i - 1) * ASCII + code(i))


def fit_evidence(samples: DataFrame) -> list[float]:
    """For every pair of ASCII characters, how much it speaks for a random string: the log of its chance after the first
    character in ``random`` strings over that in ordinary ones. Learned from ``labelled_strings`` or the like; every
    pair counts once more than seen, so without samples nothing speaks for either. Nor does a repeated character speak for
    a random string: lines and paddings are made of those.
    """
    counted = samples.where(F.length("value") > 1).groupBy("value").agg(F.count_if("random").alias("yes"), F.count_if(~F.col("random")).alias("no"))
    pairs = counted.select("yes", "no", F.explode(character_pairs(F.col("value"))).alias("pair"))
    seen = pairs.groupBy("pair").agg(F.sum("yes").alias("yes"), F.sum("no").alias("no"))
    every = samples.sparkSession.range(ASCII * ASCII).join(seen, F.col("id") == F.col("pair"), "left").na.fill(0, ["yes", "no"])
    after = Window.partitionBy((F.col("id") / ASCII).cast("int"))
    chance = lambda count: (F.col(count) + 1) / (F.sum(count).over(after) + len(ALPHABET))
    evidence = F.log(chance("yes") / chance("no"))
    repeated = F.col("id") % (ASCII + 1) == 0
    rows = every.select("id", F.when(repeated, F.least(evidence, F.lit(0.0))).otherwise(evidence).alias("evidence")).orderBy("id").collect()
    return [row["evidence"] for row in rows]


def secret_spans(text: Column, evidence: list[float], odds: float = ODDS) -> Column:
    """All secrets of a text as an array of (start, kind, end) by start, then kind as in KINDS. NULL reads as empty.

    Matches of one kind never overlap. A ``random`` string lies outside assignments and is none of the fixed kinds.
    """
    table = F.split(F.lit(",".join(map(str, evidence))), ",").cast("array<double>")
    weight = lambda value: F.aggregate(character_pairs(value), F.lit(0.0), lambda acc, pair: acc + F.get(table, pair))
    random = lambda value: ~F.regexp_like(value, F.lit(f"{ACCESS}|{HEX}")) & (weight(value) > math.log(odds))
    long_enough = lambda match: F.length(F.regexp_extract(match, ASSIGN, 2)) >= ASSIGNED_LENGTH
    gap_start = lambda p: p["end"] - F.coalesce(F.length(p["match"]), F.lit(0)) - F.length(p["gap"])

    def all_kinds(text: Column) -> Column:
        fixed = F.concat(*[once(cut(text, pattern), lambda parts: spans(parts, kind)) for kind, pattern in (("access", ACCESS), ("hex", HEX))])
        between = lambda parts: F.flatten(F.transform(parts, lambda p: once(cut(p["gap"], LONG_STRING), lambda found: spans(found, "random", random, gap_start(p)))))
        return F.concat(once(cut(text, ASSIGN), lambda parts: F.concat(spans(parts, "assign", long_enough), between(parts))), fixed)

    return F.array_sort(once(F.coalesce(text, F.lit("")), all_kinds))


def write_spans(found: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
