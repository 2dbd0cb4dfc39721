"""Column profiles: types and counts, missing values, summaries, quantiles.

Each profile is one aggregation over the table (partial aggregates per
partition, merged once), reshaped to one row per column afterwards.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _stack(one_row: DataFrame, names: Sequence[str], fields: Sequence[str], name_col: str) -> DataFrame:
    """Turn a one-row frame with columns ``{field}__{i}`` into one row per name."""
    items = [
        F.struct(
            F.lit(n).alias(name_col),
            F.lit(i + 1).alias("position"),
            *[F.col(f"{f}__{i}").alias(f) for f in fields],
        )
        for i, n in enumerate(names)
    ]
    return one_row.select(F.inline(F.array(*items)))


def column_info(df: DataFrame, with_rows: bool = False) -> DataFrame:
    """Name, 1-based position, type and count of non-null values of each column.

    With ``with_rows`` each row also carries the table's row count. One
    aggregation computes every count.
    """
    names = df.columns
    aggs = [F.count(F.col(f"`{c}`")).alias(f"non_null__{i}") for i, c in enumerate(names)]
    for i in range(len(names)):
        aggs.append(F.count(F.lit(1)).alias(f"rows__{i}"))
    one = df.agg(*aggs)
    for i, f in enumerate(df.schema.fields):
        one = one.withColumn(f"type__{i}", F.lit(f.dataType.simpleString()))
    out = _stack(one, names, ["type", "non_null", "rows"], "column")
    return out.select(
        "column", F.col("position").cast("int"), "type", "non_null", *(["rows"] if with_rows else [])
    )


def missing_audit(df: DataFrame, unreadable: Callable[[Column], Column], skip: Sequence[str] = ()) -> DataFrame:
    """Per column: nulls, and values present but unreadable by ``unreadable``.

    ``unreadable(col)`` is a predicate on a non-null value; columns in ``skip``
    count 0 unreadable values.
    """
    names = df.columns
    aggs = []
    for i, c in enumerate(names):
        col = F.col(f"`{c}`")
        aggs.append(F.count_if(col.isNull()).alias(f"nulls__{i}"))
        if c in skip:
            aggs.append(F.lit(0).cast("bigint").alias(f"unreadable__{i}"))
        else:
            aggs.append(F.count_if(col.isNotNull() & unreadable(col)).alias(f"unreadable__{i}"))
    return _stack(df.agg(*aggs), names, ["nulls", "unreadable"], "column").select(
        "column", F.col("position").cast("int"), "nulls", "unreadable"
    )


def to_long(df: DataFrame, ids: Sequence[str], cols: Sequence[str], name_col: str = "feature", value_col: str = "value") -> DataFrame:
    """One row per id and column, values cast to double (nulls kept)."""
    typed = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in cols])
    return typed.unpivot(list(ids), list(cols), name_col, value_col)


#: Steps of the approximate ranking that narrows a bracket, and its accuracy.
BRACKET_STEPS, BRACKET_ACCURACY = 1_000, 10_000


def _ranking(inside: Column) -> Column:
    """Approximate values at evenly spaced ranks, from the lowest to the highest."""
    steps = F.array(*[F.lit(i / BRACKET_STEPS) for i in range(BRACKET_STEPS + 1)])
    return F.percentile_approx(inside, steps, BRACKET_ACCURACY)


def _narrower(rank: int, rows: int, ranking: Sequence[float], low: float, high: float) -> tuple[float, float]:
    """A bracket around the value at ``rank`` among ``rows`` that lie between ``low`` and ``high``.

    It is a step wider on both sides than needed, as ``ranking`` is approximate.
    """
    below = rank * BRACKET_STEPS // rows - 1
    above = -(-(rank + 1) * BRACKET_STEPS // rows) + 1
    return (ranking[below] if below > 0 else low), (ranking[above] if above < BRACKET_STEPS else high)


def exact_quantiles(
    long: DataFrame, group: str, value: str, probs: Sequence[float] = (0.25, 0.5, 0.75), few: int = 10_000
) -> DataFrame:
    """Exact quantiles per group, interpolated linearly at position ``(n - 1) * p``.

    Selection without a sort: an approximate ranking gives two values that
    bracket each wanted one, and a pass over the table counts the values up to
    the lower of them. Brackets narrow about 300-fold a pass, until at most
    ``few`` values lie strictly between; only these are fetched and sorted. A
    value that many rows share becomes the edge of a bracket and is counted,
    never fetched. For groups that are few, such as the columns of a table.
    Nulls are left out. Returns (group, p, value).
    """
    values = long.where(F.col(value).isNotNull()).select(F.col(group).alias("g"), F.col(value).cast("double").alias("v"))
    counts = {r.g: r.n for r in values.groupBy("g").agg(F.count("*").alias("n")).collect()}
    positions = {(g, float(p)): (n - 1) * float(p) for g, n in counts.items() for p in probs}
    ranks = {(g, r) for (g, _), at in positions.items() for r in (math.floor(at), math.ceil(at))}
    open_, found = {target: (-math.inf, math.inf) for target in ranks}, {}
    fields = [long.select(F.col(group).alias("g")).schema["g"], *T.StructType.fromDDL("r long, low double, high double")]

    def beside_brackets(brackets: dict) -> DataFrame:
        rows = [(*target, *edges) for target, edges in brackets.items()]
        return values.join(F.broadcast(long.sparkSession.createDataFrame(rows, T.StructType(fields))), "g")

    between = (F.col("v") > F.col("low")) & (F.col("v") < F.col("high"))
    small = {}
    while open_:
        seen = beside_brackets(open_).groupBy("g", "r").agg(
            F.count_if(F.col("v") <= F.col("low")).alias("up_to"),
            F.count_if(between).alias("inside"),
            _ranking(F.when(between, F.col("v"))).alias("ranking"),
        )
        for row in seen.collect():
            target, rank = (row.g, row.r), row.r - row.up_to
            low, high = open_.pop(target)
            if rank < 0 or rank >= row.inside:
                found[target] = low if rank < 0 else high
            elif row.inside <= few:
                small[target] = (low, high, rank)
            else:
                open_[target] = _narrower(rank, row.inside, row.ranking, low, high)
    if small:
        brackets = {target: edges[:2] for target, edges in small.items()}
        fetched = beside_brackets(brackets).where(between).groupBy("g", "r").agg(F.sort_array(F.collect_list("v")).alias("vs"))
        found |= {(row.g, row.r): row.vs[small[row.g, row.r][2]] for row in fetched.collect()}

    def interpolated(g, at: float) -> float:
        low, high = found[g, math.floor(at)], found[g, math.ceil(at)]
        return low if low == high else low + (at - math.floor(at)) * (high - low)

    schema = T.StructType([T.StructField(group, fields[0].dataType)]).add("p", "double").add(value, "double")
    return long.sparkSession.createDataFrame([(g, p, interpolated(g, at)) for (g, p), at in positions.items()], schema)


def _named(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The given column names, one row each: position, feature."""
    names = F.posexplode(F.array(*[F.lit(c) for c in cols])).alias("position", "feature")
    return df.sparkSession.range(1).select(names)


def describe(df: DataFrame, cols: Sequence[str], probs: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quantiles and max per column.

    Moments come from one aggregation; quantiles from ``exact_quantiles``.
    """
    long = to_long(df, [], cols).where(F.col("value").isNotNull())
    stats = long.groupBy("feature").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    q = exact_quantiles(long, "feature", "value", probs)
    names = [f"q{int(round(p * 100))}" for p in probs]
    wide = q.groupBy("feature").pivot("p", [float(p) for p in probs]).agg(F.first("value"))
    wide = wide.select("feature", *[F.col(f"`{float(p)}`").alias(n) for p, n in zip(probs, names)])
    # a column without values has a row too
    count = F.coalesce("count", F.lit(0)).alias("count")
    return (
        _named(df, cols)
        .join(stats, "feature", "left")
        .join(wide, "feature", "left")
        .orderBy("position")
        .select("feature", count, "mean", "stddev", "min", *names, "max")
    )


def approx_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float] = (0.25, 0.5, 0.75), accuracy: int = 10000) -> DataFrame:
    """One-pass approximate quantiles per column: (feature, p, value).

    ``percentile_approx`` keeps a bounded sketch per column; a returned value's
    rank is within ``n / accuracy`` of the exact rank.
    """
    long = to_long(df, [], cols).where(F.col("value").isNotNull())
    arr = F.percentile_approx("value", F.array(*[F.lit(float(p)) for p in probs]), accuracy)
    sk = long.groupBy("feature").agg(arr.alias("_q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("_q").alias("value"))
    every = _named(df, cols).join(sk, "feature", "left").withColumn("_q", F.coalesce("_q", F.array()))
    return every.select("feature", F.inline(pairs)).select("feature", F.col("p").cast("double"), F.col("value").cast("double"))
