"""Incremental updates of the stored ad counts as new sheets are transcribed.

Each run appends one batch with the keys of its new lines to the ``merged_lines`` tracking table.
The counts table records how many batches it includes and is replaced last. As a result, every line
is processed exactly once, and late-arriving lines in an existing file are still picked up.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordlens.plans.towns.counts import count_ads_by_town_key
from recordlens.settings import Study
from recordlens.sources.outputs import Outputs, batch_output_name
from recordlens.sources.scratch import temporary_tables
from recordlens.sources.sheet_lines import LINE_KEY, accepted_ads, parse_ad_lines

_MERGED_LINES_TABLE = "merged_lines"


def merge_new_lines(
    outputs: Outputs,
    name: str,
    initial_counts: DataFrame,
    lines: DataFrame,
    study: Study,
) -> DataFrame:
    """Merge unprocessed lines into an output's counts and return the stored result.

    If the output does not exist yet, it is initialized from ``initial_counts``.
    """
    initial_state = initial_counts.selectExpr(
        "city", "number AS old_number", "0L AS added", "number", "0 AS batches"
    )
    if not outputs.current_path(name):
        outputs.replace_table(name, initial_state)
    counts = outputs.read_table(name, initial_state.schema)
    num_batches = counts.agg(F.max("batches")).first()[0] or 0
    processed_keys = outputs.read_batches(
        _MERGED_LINES_TABLE, lines.select(LINE_KEY).schema, range(num_batches)
    )

    with temporary_tables(outputs.spark) as materialize:
        new_lines = materialize(
            lines.dropDuplicates(LINE_KEY).join(processed_keys, LINE_KEY, "left_anti")
        )
        if not new_lines.isEmpty():
            outputs.replace_table(
                batch_output_name(_MERGED_LINES_TABLE, num_batches),
                new_lines.select(LINE_KEY),
            )
            updated_counts = _increment_ad_counts(
                counts, accepted_ads(parse_ad_lines(new_lines)), study
            )
            counts = outputs.replace_table(
                name, updated_counts.withColumn("batches", F.lit(num_batches + 1))
            )
    return counts.drop("batches")


def _increment_ad_counts(
    counts: DataFrame, new_ads: DataFrame, study: Study
) -> DataFrame:
    """Increment each town's ``added`` and ``number`` by its count of new ads."""
    merged = counts.join(
        count_ads_by_town_key(new_ads, study).toDF("city", "new"), "city", "left"
    )
    return merged.withColumns(
        {
            "added": F.col("added") + F.zeroifnull("new"),
            "number": F.coalesce(F.col("number") + F.col("new"), "number", "new"),
        }
    ).drop("new")
