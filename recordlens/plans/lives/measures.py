"""Age measures as weighted values, with columns ``measure``, ``value`` and ``copies`` (the weight).

``marriage_ages`` is a many-to-many join on name, so it fans out heavily for common names.
Statistics need only the values and their frequencies, so rows are pre-aggregated by name and date,
and a salted join distributes the remaining date pairs across the cluster. When a rank error is
allowed, adjacent dates are merged first, which leaves few pairs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordlens.functions.dates import years_between
from recordlens.operators.joins import join_by_key, salted_join
from recordlens.operators.skew import estimate_key_counts
from recordlens.plans.lives.ages import WEDDING_MEASURES


def build_ad_age_measure(ages: DataFrame) -> DataFrame:
    """Build the ``age_ad`` measure over all ``compute_ad_ages`` rows, each with a weight of 1."""
    return ages.unpivot([], "age_ad", "measure", "value").withColumn("copies", F.lit(1))


def build_married_ad_age_measure(ages: DataFrame, weddings: DataFrame) -> DataFrame:
    """Build the ``age_ad`` measure over ``marriage_ages``, weighted by marriages per name."""
    wedding_counts = weddings.groupBy("name").agg(F.count("*").alias("copies"))
    return join_by_key(ages, wedding_counts, "name").unpivot(
        "copies", "age_ad", "measure", "value"
    )


def compute_years_to_marriage(
    ages: DataFrame,
    weddings: DataFrame,
    *measures: str,
    rank_error: float = 0.0,
    common: DataFrame | None = None,
    marriages: DataFrame | None = None,
) -> DataFrame:
    """Compute the given ``WEDDING_MEASURES`` over ``marriage_ages``, each with its ``start`` date.

    The fraction of a measure's values below any threshold is accurate to within ``rank_error``.
    The total count is always exact. If ``common`` (from ``common_names``) is given, hot key
    detection is limited to those names.

    Pass an already materialized ``marriage_ages`` result as ``marriages`` to skip the join.
    """
    if marriages is not None:
        return _unpivot_marriage_measures(marriages, list(measures))

    def estimate_dates_per_name(date_counts: DataFrame) -> DataFrame:
        candidates = (
            date_counts
            if common is None
            else date_counts.join(common, "name", "left_semi")
        )
        return estimate_key_counts(candidates, "name")

    start_columns = [
        F.col(WEDDING_MEASURES[measure]).alias(measure) for measure in measures
    ]
    start_counts = (
        ages.unpivot("name", start_columns, "measure", "start")
        .dropna()
        .groupBy("name", "measure", "start")
        .agg(F.count("*").alias("persons"))
    )
    end_counts = (
        weddings.filter(F.isnotnull("marriage_date_format"))
        .groupBy("name", F.col("marriage_date_format").alias("end"))
        .agg(F.count("*").alias("weddings"))
    )
    if rank_error:
        # A measure is monotonic in its start and end dates, so the two rank errors are additive.
        start_counts = _compress_date_counts(
            start_counts, ["name", "measure"], "start", "persons", rank_error / 2
        )
        end_counts = _compress_date_counts(
            end_counts, ["name"], "end", "weddings", rank_error / 2
        )
    key_counts = {
        "left_counts": estimate_dates_per_name(start_counts),
        "right_counts": estimate_dates_per_name(end_counts),
    }
    return salted_join(start_counts, end_counts, "name", **key_counts).select(
        "measure",
        "start",
        years_between("start", "end").alias("value"),
        (F.col("persons") * F.col("weddings")).alias("copies"),
    )


def _unpivot_marriage_measures(marriages: DataFrame, measures: list[str]) -> DataFrame:
    """Unpivot a ``marriage_ages`` result into the schema of ``compute_years_to_marriage``."""
    date_columns = [WEDDING_MEASURES[measure] for measure in measures]
    start_cases = [
        F.when(F.col("measure") == name, F.col(column))
        for name, column in zip(measures, date_columns)
    ]
    unpivoted = marriages.unpivot(date_columns, measures, "measure", "value").filter(
        F.isnotnull("value")
    )
    start_date = F.coalesce(*start_cases)
    unit_weight = F.lit(1).cast("long")
    return unpivoted.select(
        "measure", start_date.alias("start"), "value", unit_weight.alias("copies")
    )


def _compress_date_counts(
    counts: DataFrame,
    group_columns: list[str],
    date_column: str,
    weight: str,
    error: float,
) -> DataFrame:
    """Quantize each group's cumulative count, shifting it by at most ``error`` times the total.

    At most ``1 / error`` dates per group keep a nonzero weight. Each group has at most one row per
    day, which bounds the window size.
    """
    group_window = Window.partitionBy(group_columns)
    total = F.col("total")
    running_total = F.col("so_far")
    tolerance = F.floor(total * error)

    def quantize(count: Column) -> Column:
        nearest = count + tolerance - (count + tolerance) % (2 * tolerance + 1)
        return F.when(count < total, F.least(nearest, total)).otherwise(total)

    with_totals = counts.withColumns(
        {
            "total": F.sum(weight).over(group_window),
            "so_far": F.sum(weight).over(group_window.orderBy(date_column)),
        }
    )
    compressed = with_totals.withColumn(
        weight, quantize(running_total) - quantize(running_total - F.col(weight))
    )
    return compressed.filter(F.col(weight) > 0).select(counts.columns)


def build_age_measures(
    ages: DataFrame,
    weddings: DataFrame,
    rank_error: float = 0.0,
    common: DataFrame | None = None,
    marriages: DataFrame | None = None,
) -> DataFrame:
    """Build ``age_ad`` for everyone, plus ``age_marriage`` and ``diff_ad_marriage`` if married."""
    marriage_measures = compute_years_to_marriage(
        ages,
        weddings,
        *WEDDING_MEASURES,
        rank_error=rank_error,
        common=common,
        marriages=marriages,
    )
    return build_ad_age_measure(ages).unionByName(marriage_measures.drop("start"))


def build_married_age_measures(ages: DataFrame, weddings: DataFrame) -> DataFrame:
    """Build the ``age_ad`` and ``age_marriage`` measures for married people only."""
    age_at_marriage = compute_years_to_marriage(ages, weddings, "age_marriage")
    return build_married_ad_age_measure(ages, weddings).unionByName(
        age_at_marriage.drop("start")
    )
