"""Summary statistics for the age measures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordlens.functions.dates import decade
from recordlens.operators.joins import join_lookup, join_by_key
from recordlens.operators.quantile_sketch import (
    merge_sketches,
    query_sketch_quantiles,
    build_sketches,
)
from recordlens.operators.summaries import describe, compute_medians, value_counts
from recordlens.plans.identities.links import explode_ad_labels
from recordlens.plans.lives.ages import fill_ad_dates, add_age_at_ad
from recordlens.plans.lives.measures import (
    build_age_measures,
    compute_years_to_marriage,
)
from recordlens.plans.trades.titles import split_titles
from recordlens.settings import Study

_SHORT_NAMES = {
    "age_marriage": "marriage_age",
    "age_ad": "ad_age",
    "diff_ad_marriage": "diff",
}
_PERCENTILES = (25, 50, 75)
_QUARTILES = {f"p{percent}": percent / 100 for percent in _PERCENTILES}
# Total rank error budget, and the part allotted to the sketch when dates are compressed first.
_RANK_ERROR, _SKETCH_ERROR = 0.001, 0.0002


def medians_and_means(
    ages: DataFrame,
    weddings: DataFrame,
    common: DataFrame | None = None,
    marriages: DataFrame | None = None,
) -> DataFrame:
    """Return one row with the exact median and the mean of each of the three age measures."""
    agg_exprs = [
        _statistic_for_measure(measure, statistic).alias(f"{prefix}_{name}")
        for measure, name in _SHORT_NAMES.items()
        for statistic, prefix in (("median", "med"), ("mean", "mean"))
    ]
    measures = build_age_measures(ages, weddings, common=common, marriages=marriages)
    return compute_medians(measures, "measure", "value", "copies").agg(*agg_exprs)


def compute_quartiles(ages: DataFrame, weddings: DataFrame) -> DataFrame:
    """Estimate quartiles, returning three rows per age measure even if it has no values."""
    measures = build_age_measures(ages, weddings, _RANK_ERROR - _SKETCH_ERROR)
    sketches = build_sketches(measures, ["measure"], "value", "copies", _SKETCH_ERROR)
    quartiles = query_sketch_quantiles(sketches, ["measure"], _QUARTILES)
    row_structs = [
        F.struct(
            F.lit(measure).alias("measure"),
            F.lit(percent).alias("percent"),
            F.zeroifnull(_statistic_for_measure(measure, "n")).alias("n"),
            _statistic_for_measure(measure, f"p{percent}").alias("estimate"),
        )
        for measure in _SHORT_NAMES
        for percent in _PERCENTILES
    ]
    return quartiles.agg(F.array(*row_structs).alias("rows")).select(F.inline("rows"))


def age_sketches(ages: DataFrame) -> DataFrame:
    """Build a quantile sketch of age at first ad for each ``decade`` of the ad date."""
    with_decade = ages.withColumn("decade", decade(F.year("ad_date_format")))
    return build_sketches(with_decade, ["decade"], "age_ad", None, _RANK_ERROR)


def compute_quartiles_by_decade(sketches: DataFrame) -> DataFrame:
    """Estimate quartiles per decade from ``age_sketches``, plus an overall row (null decade)."""
    overall_sketch = merge_sketches(sketches, [], _RANK_ERROR)
    all_sketches = sketches.unionByName(overall_sketch, allowMissingColumns=True)
    return query_sketch_quantiles(all_sketches, ["decade"], _QUARTILES)


def summarize_event_order_by_decade(ages: DataFrame, weddings: DataFrame) -> DataFrame:
    """Count how often each event came first and compute the median gap, per decade of first ad."""
    gaps = compute_years_to_marriage(ages, weddings, "diff_ad_marriage")
    with_decade = gaps.withColumn("decade", decade(F.year("start")))
    gap_counts = value_counts(with_decade, "decade", "value", "copies")

    def count_with_sign(sign: int) -> Column:
        return F.sum(F.when(F.signum("value") == sign, F.col("copies")).otherwise(0))

    order_counts = gap_counts.groupBy("decade").agg(
        count_with_sign(1).alias("ad_first"),
        count_with_sign(0).alias("same_day"),
        count_with_sign(-1).alias("marriage_first"),
    )
    medians = describe(gap_counts, "decade", {"med_diff": 0.5}).select(
        "decade", "med_diff"
    )
    return join_lookup(order_counts, medians, "decade")


def summarize_ages_by_title(
    people: DataFrame, ads: DataFrame, study: Study
) -> DataFrame:
    """Compute the count, median age and mean age of advertisers with a known age per job title."""
    # A label has few distinct titles regardless of its ad count, so join fan-out is minimal.
    titles = (
        split_titles(explode_ad_labels(ads), study)
        .select("name_id", "job_title")
        .dropna()
    )
    ages = (
        add_age_at_ad(fill_ad_dates(people, study)).select("name_id", "age_ad").dropna()
    )
    ages_with_titles = join_by_key(
        ages.groupBy(ages.columns).count(), titles.distinct(), "name_id"
    )
    summary = compute_medians(ages_with_titles, "job_title", "age_ad", "count")
    return summary.withColumnsRenamed(
        {"n": "persons", "median": "median_age", "mean": "mean_age"}
    )


def _statistic_for_measure(measure: str, statistic: str) -> Column:
    """Return an aggregate that selects ``statistic`` from the single row for ``measure``, if any."""
    return F.max(F.when(F.col("measure") == measure, F.col(statistic)))
