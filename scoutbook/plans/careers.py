"""Racing-driver careers: typed figures, audits, summaries and correlations.

Careers are delivered with every figure as text: decimal commas, ``n/d``,
empty strings and copies of the same driver. ``typed_careers`` reads them
once into numbers; the statistics then run as single aggregations over the
typed table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutbook.functions.text import is_decimal, utrim
from scoutbook.operators.correlation import correlation_matrix, correlations_with
from scoutbook.operators.profiling import approx_quantiles, column_info, describe, missing_audit, to_long
from scoutbook.operators.ranking import global_index
from scoutbook.operators.splits import hash_split
from scoutbook.sources.storage import new_run_dir, publish
from scoutbook.sources.tables import CAREER_FIGURES, read_table

#: Figures that are whole numbers (counts, years, flags); the rest are decimals.
INTEGER_FIGURES = (
    "races", "seasons", "wins", "poles", "podiums", "fastest_laps", "dnfs", "laps", "laps_led",
    "debut", "retired", "champion", "best_car", "mate_wins", "mate_losses", "titles", "points",
)

#: The five performance rates the champion models learn from.
PERFORMANCE_FEATURES = ("win_pct", "pole_pct", "podium_pct", "fastest_lap_pct", "points_per_race")

#: The ten unscaled features of the driver clustering.
CLUSTER_FEATURES = (
    "best_car_pct", "points_per_race", "avg_grid", "avg_finish", "avg_gain",
    "win_pct", "pole_pct", "podium_pct", "fastest_lap_pct", "dnf_pct",
)

#: The twelve features of the similarity search, in this order.
SIMILARITY_FEATURES = (
    "avg_grid", "avg_finish", "win_pct", "pole_pct", "podium_pct", "fastest_lap_pct", "dnf_pct",
    "best_car_pct", "points_per_race", "mate_pct", "titles", "led_share",
)

#: Debut years of the scoring cohort, both ends included.
COHORT_YEARS = (2004, 2020)


def figure_text(c: Column | str) -> Column:
    """A figure's text trimmed, with a decimal comma read as a point."""
    c = F.col(c) if isinstance(c, str) else c
    return F.translate(utrim(c), ",", ".")


def read_figure(name: str) -> Column:
    """The figure as a number: int (truncated toward zero) or double; null if unreadable."""
    t = figure_text(name)
    value = F.when(is_decimal(t), t.try_cast("double"))
    if name in INTEGER_FIGURES:
        value = value.try_cast("int")
    return value.alias(name)


def unique_drivers(careers: DataFrame) -> DataFrame:
    """Each driver once (copies of a driver are identical rows)."""
    return careers.dropDuplicates(["driver_id"])


def typed_careers(careers: DataFrame) -> DataFrame:
    """One row per driver with the 28 figures as int or double."""
    return unique_drivers(careers).select("driver_id", "name", *[read_figure(f) for f in CAREER_FIGURES])


def rescaled_features(typed: DataFrame) -> DataFrame:
    """The twelve similarity features: percentages / 100, points per race / 25,
    titles as a number and ``led_share`` = laps led / laps."""
    cols = {}
    for f in SIMILARITY_FEATURES:
        if f == "led_share":
            cols[f] = F.try_divide(F.col("laps_led").cast("double"), F.col("laps").cast("double"))
        elif f.endswith("_pct"):
            cols[f] = F.col(f) / 100.0
        elif f == "points_per_race":
            cols[f] = F.col(f) / 25.0
        else:
            cols[f] = F.col(f).cast("double")
    return typed.select("driver_id", "name", *[c.alias(n) for n, c in cols.items()])


def cohort(debut: Column | str = "debut", years: tuple[int, int] = COHORT_YEARS) -> Column:
    """'score' for a debut inside the cohort years, 'train' for any other, null if unknown."""
    d = F.col(debut) if isinstance(debut, str) else debut
    lo, hi = years
    return F.when(d.between(lo, hi), F.lit("score")).when(d.isNotNull(), F.lit("train"))


def usable(typed: DataFrame, features=PERFORMANCE_FEATURES) -> DataFrame:
    """Drivers with a known champion flag and every model feature."""
    cond = F.col("champion").isNotNull()
    for f in features:
        cond = cond & F.col(f).isNotNull()
    return typed.where(cond)


# ------------------------------------------------------------ reports


def null_audit(careers: DataFrame) -> DataFrame:
    """Per raw column: nulls, and present values that do not read as numbers."""
    return missing_audit(careers, lambda c: ~is_decimal(figure_text(c)), skip=("driver_id", "name"))


def typed_column_info(careers: DataFrame) -> DataFrame:
    return column_info(typed_careers(careers))


def describe_features(careers: DataFrame) -> DataFrame:
    """Summary statistics with interpolated quartiles of the rescaled features."""
    return describe(rescaled_features(typed_careers(careers)), SIMILARITY_FEATURES)


def feature_quantiles_approx(careers: DataFrame) -> DataFrame:
    return approx_quantiles(rescaled_features(typed_careers(careers)), SIMILARITY_FEATURES)


def champion_correlations(careers: DataFrame) -> DataFrame:
    return correlations_with(typed_careers(careers), "champion", CAREER_FIGURES)


def figure_correlation_matrix(careers: DataFrame) -> DataFrame:
    return correlation_matrix(typed_careers(careers), CAREER_FIGURES)


def features_long(careers: DataFrame) -> DataFrame:
    return to_long(typed_careers(careers), ["driver_id"], CAREER_FIGURES)


def debut_cohorts(careers: DataFrame, years: tuple[int, int] = COHORT_YEARS) -> DataFrame:
    t = typed_careers(careers)
    return t.select("driver_id", "debut", cohort("debut", years).alias("cohort")).where(F.col("cohort").isNotNull())


def drivers_named(careers: DataFrame, needle: str = "Mar") -> DataFrame:
    """Drivers whose name contains ``needle`` (case-sensitive, as written)."""
    # copies of a driver are identical, so filtering before deduplicating is exact
    return unique_drivers(careers.where(F.col("name").contains(needle))).select("driver_id", "name")


def cohort_counts(careers: DataFrame, years: tuple[int, int] = COHORT_YEARS) -> DataFrame:
    """Usable drivers and champions in each cohort; both cohorts always present."""
    u = usable(typed_careers(careers)).withColumn("cohort", cohort("debut", years))
    is_train, is_score = F.col("cohort") == "train", F.col("cohort") == "score"
    champ = F.col("champion") == 1
    one = u.agg(
        F.count_if(is_train).alias("train_d"), F.count_if(is_train & champ).alias("train_c"),
        F.count_if(is_score).alias("score_d"), F.count_if(is_score & champ).alias("score_c"),
    )
    return one.select(
        F.inline(
            F.array(
                F.struct(F.lit("train").alias("cohort"), F.col("train_d").alias("drivers"), F.col("train_c").alias("champions")),
                F.struct(F.lit("score").alias("cohort"), F.col("score_d").alias("drivers"), F.col("score_c").alias("champions")),
            )
        )
    )


def random_split(careers: DataFrame, weights=(0.9, 0.1), seed: int = 12345) -> DataFrame:
    """Each driver in 'train' or 'test', drawn from the seed and the driver id."""
    d = careers.select("driver_id").distinct()
    return hash_split(d, "driver_id", weights, seed, names=("train", "test"))


def name_index(careers: DataFrame) -> DataFrame:
    """Names numbered by frequency (most frequent 0), ties by name in code point order.

    ``hot`` is the name's slot in a one-hot encoding that drops the last name.
    The numbering is a distributed sort with per-partition offsets, so the
    list of names never has to fit on one machine.
    """
    counts = unique_drivers(careers).groupBy("name").agg(F.count(F.lit(1)).alias("drivers"))
    # binary order of UTF-8 bytes equals code point order
    indexed = global_index(counts, [F.col("drivers").desc(), F.col("name").cast("binary").asc()], "name_index")
    total = counts.count()
    return indexed.select(
        "name",
        "drivers",
        F.col("name_index").cast("int").alias("name_index"),
        F.when(F.col("name_index") < total - 1, F.col("name_index")).cast("int").alias("hot"),
    )


# ------------------------------------------------------------ jobs


def _careers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "driver_careers")


def run_load_driver_careers(spark, folder):
    """Typed careers, written as a table."""
    return publish(typed_careers(_careers(spark, folder)), new_run_dir(spark, "careers_typed"))


def run_driver_null_audit(spark, folder):
    return null_audit(_careers(spark, folder))


def run_driver_column_info(spark, folder):
    return typed_column_info(_careers(spark, folder))


def run_describe_driver_features(spark, folder):
    return describe_features(_careers(spark, folder))


def run_driver_feature_quantiles_approx(spark, folder):
    return feature_quantiles_approx(_careers(spark, folder))


def run_champion_correlations(spark, folder):
    return champion_correlations(_careers(spark, folder))


def run_driver_correlation_matrix(spark, folder):
    return figure_correlation_matrix(_careers(spark, folder))


def run_driver_features_long(spark, folder):
    return features_long(_careers(spark, folder))


def run_debut_cohorts(spark, folder):
    return debut_cohorts(_careers(spark, folder))


def run_drivers_named(spark, folder):
    return drivers_named(_careers(spark, folder))


def run_driver_cohort_counts(spark, folder):
    return cohort_counts(_careers(spark, folder))


def run_driver_random_split(spark, folder):
    return random_split(_careers(spark, folder))


def run_driver_name_index(spark, folder):
    return name_index(_careers(spark, folder))
