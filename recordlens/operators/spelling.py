"""Fuzzy join on strings with an edit distance of one."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordlens.operators.cleaning import compute_once

_REPLACED, _SWAPPED, _LEFT_IS_LONGER, _RIGHT_IS_LONGER = range(4)
_MIN_BLOCK_LENGTH = 64


def one_edit_join(
    left: DataFrame,
    left_col: str,
    right: DataFrame,
    right_col: str,
    blocking_cols: Sequence[str] = (),
    swaps: bool = False,
) -> DataFrame:
    """Join rows whose strings differ by exactly one inserted, deleted or substituted code point.

    With ``swaps``, transposing two adjacent characters also counts as one edit. Only rows that
    match on ``blocking_cols`` are joined.

    This is an equi-join on signatures. Two distinct strings share a signature only if they are one
    edit apart, and then share exactly one. The cost therefore scales with the input and output
    size, regardless of common prefixes or suffixes. Signatures are shuffled with a hash of the
    string instead of the string itself.
    """
    left = left.withColumn("_left", F.xxhash64(left_col, *blocking_cols))
    right = right.withColumn("_right", F.xxhash64(right_col, *blocking_cols))
    left_signatures = _generate_signatures(
        left, left_col, "_left", blocking_cols, _LEFT_IS_LONGER, swaps
    )
    right_signatures = _generate_signatures(
        right, right_col, "_right", blocking_cols, _RIGHT_IS_LONGER, swaps
    )
    # Spark's size estimates ignore the dozens of signatures per row, so prevent a broadcast join.
    matches = left_signatures.join(right_signatures.hint("merge"), "_signature").filter(
        F.col("_left") != F.col("_right")
    )
    edits = matches.select(
        "_left", "_right", F.greatest("_left_place", "_right_place").alias("_place")
    )
    pairs = left.join(edits, "_left").join(right, ["_right", *blocking_cols])
    # Signatures are hashes and can collide, so verify each edit against the strings.
    verified = pairs.filter(
        _is_single_edit(F.col(left_col), F.col(right_col), F.col("_place"), swaps)
    )
    return verified.drop("_left", "_right", "_place")


def _delete_substring(text: Column | str, position: Column, length: int = 1) -> Column:
    return F.overlay(text, F.lit(""), position, length)


def _is_single_edit(a: Column, b: Column, position: Column, swaps: bool) -> Column:
    rest_a = _delete_substring(a, position)
    rest_b = _delete_substring(b, position)
    is_swap = F.overlay(a, F.reverse(F.substring(a, position, 2)), position, 2) == b
    return (rest_a == rest_b) | (rest_a == b) | (a == rest_b) | (F.lit(swaps) & is_swap)


def _generate_signatures(
    df: DataFrame,
    text_col: str,
    hash_col: str,
    blocking_cols: Sequence[str],
    longer_edit_type: int,
    swaps: bool,
) -> DataFrame:
    """Return one row per signature: a hash of the edit type and the text a matching pair shares."""
    shorter_edit_type = _LEFT_IS_LONGER + _RIGHT_IS_LONGER - longer_edit_type
    position = F.col("place")
    is_shorter = F.col("lacking") == 1
    current_char = F.substring("block", position, 1)
    next_char = F.substring("block", position + 1, 1)

    def build_signature(edit_type: int, *shared_parts: Column | str) -> Column:
        return F.xxhash64("around", F.lit(edit_type), *shared_parts)

    rest = _delete_substring("block", position)
    # Deleting any character in a run of repeats gives the same string, so only try the last one.
    edit_signatures = [
        build_signature(_REPLACED, position, rest),
        F.when(current_char != next_char, build_signature(longer_edit_type, rest)),
    ]
    if swaps:
        sorted_chars = F.least(current_char, next_char), F.greatest(
            current_char, next_char
        )
        swap_signature = build_signature(
            _SWAPPED, position, *sorted_chars, _delete_substring("block", position, 2)
        )
        edit_signatures.append(
            F.when(~next_char.isin(current_char, ""), swap_signature)
        )
    full_block_signature = F.array(build_signature(shorter_edit_type, "block"))
    signatures = F.when(is_shorter, full_block_signature).otherwise(
        F.array(*edit_signatures)
    )

    positions = F.when(is_shorter, F.array(F.lit(0))).otherwise(
        F.sequence(F.lit(1), F.least("size", F.length("block")))
    )
    return (
        _split_into_blocks(
            df.select(
                hash_col,
                F.col(text_col).alias("text"),
                F.struct(*blocking_cols).alias("scope"),
            )
        )
        .withColumn("place", F.explode(positions))
        .select(
            hash_col,
            (F.col("before") + position).alias(f"{hash_col}_place"),
            F.explode(signatures).alias("_signature"),
        )
    )


def _split_into_blocks(texts: DataFrame) -> DataFrame:
    """Return each ``block`` that may contain an edit, with a hash of the text ``around`` it.

    Block size is about the square root of the length, so a long string is not rehashed for every
    character. A block holds ``size`` characters plus one of lookahead. Each string is split twice:
    by its own length, and as if it were a longer string with one character deleted (``lacking``).
    """
    length = F.col("length")
    block_size = F.col("size")
    offset = F.col("before")
    splits = (
        texts.withColumn("lacking", F.explode(F.lit([0, 1])))
        .withColumn("length", F.length("text") + F.col("lacking"))
        .filter(length > 0)
        .withColumn(
            "size", F.greatest(F.sqrt(length).cast("int"), F.lit(_MIN_BLOCK_LENGTH))
        )
        .withColumn("before", F.explode(F.sequence(F.lit(0), length - 1, block_size)))
    )
    width = block_size + 1 - F.col("lacking")
    return compute_once(
        splits,
        block=F.substring("text", offset + 1, width),
        around=F.xxhash64(
            "scope", offset, F.overlay("text", F.lit(""), offset + 1, width)
        ),
    )
