"""Detection of sibling groups and their joint ads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordlens.functions.places import text_key
from recordlens.functions.text import LIST_SEPARATOR
from recordlens.operators.joins import salted_enrich
from recordlens.plans.identities.links import explode_ad_labels
from recordlens.sources.scratch import checkpoint

_PARENT_COLUMNS = ["father", "mother"]


def find_sibling_businesses(people: DataFrame, ads: DataFrame) -> DataFrame:
    """Find parents of several researched ``children`` and count ``joint_ads`` naming two or more.

    Duplicate person records are resolved by taking the first row that names both parents.
    """
    parents = F.struct(*[text_key(parent).alias(parent) for parent in _PARENT_COLUMNS])
    children = checkpoint(
        people.dropna(subset=["name_id", *_PARENT_COLUMNS])
        .groupBy("name_id")
        .agg(F.min_by(parents, "row_id").alias("parents"))
    )
    families = children.groupBy("parents").agg(F.count("*").alias("children"))

    partnership_ads = ads.filter(F.col("name_id").contains(LIST_SEPARATOR)).select(
        "row_id", "name_id"
    )
    joint_ads = (
        salted_enrich(explode_ad_labels(partnership_ads), children, "name_id")
        .groupBy("parents", "row_id")
        .count()
        .filter(F.col("count") > 1)
        .groupBy("parents")
        .agg(F.count("*").alias("joint_ads"))
    )
    return (
        families.filter(F.col("children") > 1)
        .join(joint_ads, "parents", "left")
        .select("parents.*", "children", F.zeroifnull("joint_ads").alias("joint_ads"))
    )
