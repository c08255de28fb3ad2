"""Codebook validation rules for the ads and people sheets.

Ads are aggregated by ID before they are joined to people. This avoids skew: an ID shared by a third
of all ads is a single row in those joins.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordlens.functions.dates import parse_partial_date
from recordlens.functions.text import pieces
from recordlens.operators.cleaning import compute_once
from recordlens.operators.joins import join_lookup
from recordlens.plans.identities.links import explode_ad_labels
from recordlens.settings import Study

CONFIDENCE_LEVELS = ["low", "medium", "high"]


def find_ad_violations(ads: DataFrame, study: Study) -> DataFrame:
    """Return the ``row_id``, ``rule`` and offending ``value`` of each violation in the ads."""

    def count_items(column: str) -> Column:
        return F.zeroifnull(F.array_size(pieces(column)))

    # Exclude directories, whose entries are expected to share one ad ID.
    non_directory_ads = ads.filter(~F.col("ad_id").isin(list(study.directory_ad_ids)))
    duplicate_ids = (
        non_directory_ads.groupBy("ad_id")
        .agg(F.count("*").alias("bearers"))
        .filter("bearers > 1")
    )
    is_unpaired = (count_items("name_id") != count_items("name")).alias("is_unpaired")
    rules = {
        "no_ad_id": ("ad_id", F.isnull("ad_id")),
        "shared_ad_id": ("ad_id", F.isnotnull("bearers")),
        "unpaired_names": ("name_id", F.col("is_unpaired")),
    }
    rule_inputs = ads.select("row_id", "ad_id", "name_id", is_unpaired)
    return _evaluate_rules(join_lookup(rule_inputs, duplicate_ids, "ad_id"), rules)


def find_person_violations(people: DataFrame, ads: DataFrame) -> DataFrame:
    """Return the ``row_id``, ``rule`` and offending ``value`` of each violation in ``people``."""
    rule_inputs = compute_once(
        people.select("row_id", "name_id", "confidence", "ad_id", "ad_date"),
        ad_year=F.year(parse_partial_date("ad_date")),
    )
    ad_labels = explode_ad_labels(ads)
    exists_flag = F.lit(True)
    lookups = {
        ("ad_id",): ads.groupBy("ad_id").agg(exists_flag.alias("ad_exists")),
        ("ad_id", "name_id"): ad_labels.groupBy("ad_id", "name_id").agg(
            exists_flag.alias("is_named")
        ),
        ("name_id",): ad_labels.select("name_id", "year")
        .unionByName(people.select("name_id", "row_id"), allowMissingColumns=True)
        .groupBy("name_id")
        .agg(F.min("year").alias("first_year"), F.count("row_id").alias("bearers"))
        .filter("bearers > 0"),
    }
    for join_keys, lookup in lookups.items():
        rule_inputs = join_lookup(rule_inputs, lookup, join_keys)
    rules = {
        "no_name_id": ("name_id", F.isnull("name_id")),
        "shared_name_id": ("name_id", F.col("bearers") > 1),
        "bad_confidence": ("confidence", ~F.col("confidence").isin(CONFIDENCE_LEVELS)),
        "unknown_ad": ("ad_id", F.isnotnull("ad_id") & F.isnull("ad_exists")),
        "foreign_ad": (
            "ad_id",
            F.col("ad_exists") & F.isnotnull("name_id") & F.isnull("is_named"),
        ),
        "earlier_ad": ("ad_date", F.col("ad_year") > F.col("first_year")),
    }
    return _evaluate_rules(rule_inputs, rules)


def group_violations_by_row(violations: DataFrame) -> DataFrame:
    """Return one row per invalid ``row_id``, with its violated ``rules`` sorted alphabetically."""
    return violations.groupBy("row_id").agg(
        F.sort_array(F.collect_list("rule")).alias("rules")
    )


def _evaluate_rules(
    df: DataFrame, rules: Mapping[str, tuple[str, Column]]
) -> DataFrame:
    """Evaluate all (column, condition) rules in one pass. A null condition is not a violation."""
    violations = [
        F.when(
            is_violated,
            F.struct(F.lit(rule).alias("rule"), F.col(column).alias("value")),
        )
        for rule, (column, is_violated) in rules.items()
    ]
    return df.select("row_id", F.inline(F.array(*violations))).filter(
        F.isnotnull("rule")
    )
