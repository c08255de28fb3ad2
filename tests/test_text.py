"""Tests for cleaning cells, exploding delimited lists and formatting labels."""

import html

from pyspark.sql import functions as F

from recordlens.functions.arrays import combinations, consecutive_pairs
from recordlens.functions.names import given_name_variants, honorific, tokenize_name
from recordlens.functions.places import text_key, town_key
from recordlens.functions.text import (
    fill_template,
    concat_with_default,
    concat_non_null,
    lookup_literal,
    replace_values,
)
from recordlens.operators.cleaning import (
    clean_cells,
    exclude_values,
    fill_nulls_by_key,
    explode_delimited,
    explode_delimited_zipped,
    union_tables,
)
from tests.support import assert_same_rows, frame


def applied(spark, expression, texts):
    """Evaluate an expression over the ``text`` column and return a dict of input to result."""
    df = frame(spark, "text string", [[text] for text in texts])
    return dict(df.select("text", expression).collect())


def test_clean_cells_trims_only_spaces_and_tabs(spark):
    expected = {
        " a  b\t": "a  b",
        "NA": None,
        "\tNA ": None,
        "": None,
        "  ": None,
        None: None,
        "-": "-",
        "na": "na",
        "a\u00a0": "a\u00a0",
        "\na\r": "\na\r",
    }
    df = frame(spark, "typed string, cell string", [(text, text) for text in expected])
    assert dict(clean_cells(df, ["cell"]).collect()) == expected


def test_explode_delimited_preserves_nulls_and_empty_elements(spark):
    df = frame(spark, "id int, cell string", [(1, "a; ;  b; "), (2, None), (3, "c;d")])
    assert_same_rows(
        explode_delimited(df, "cell", "place"),
        [
            (1, "a", 1),
            (1, "", 2),
            (1, " b", 3),
            (1, "", 4),
            (2, None, 1),
            (3, "c;d", 1),
        ],
    )


def test_explode_delimited_zipped_pads_with_nulls(spark):
    df = frame(spark, "a string, b string", [("p; q", "1"), (None, "2"), (None, None)])
    assert_same_rows(
        explode_delimited_zipped(df, ["a", "b"], "place"),
        [("p", "1", 1), ("q", None, 2), (None, "2", 1)],
    )


def test_exclude_values_drops_nulls_even_with_empty_list(spark):
    df = frame(spark, "name string", [["a"], ["b"], [None]])
    assert_same_rows(exclude_values(df, "name", ["a"]), [["b"]])
    assert_same_rows(exclude_values(df, "name", []), [["a"], ["b"]])


def test_fill_nulls_by_key_fills_only_nulls_of_listed_keys(spark):
    df = frame(
        spark, "key string, date string", [("k", None), ("k", "1802"), ("j", None)]
    )
    assert_same_rows(
        fill_nulls_by_key(df, "date", "key", {"k": "1844"}),
        [("k", "1844"), ("k", "1802"), ("j", None)],
    )


def test_union_tables_casts_numbers_to_strings(spark):
    int_df = frame(spark, "date int", [[1844]])
    string_df = frame(spark, "date string", [["May 1802"]])
    assert_same_rows(
        union_tables(int_df, string_df, int_df), [["1844"], ["1844"], ["May 1802"]]
    )


def test_lookups_require_exact_match(spark):
    assert applied(spark, replace_values("text", {"a": "A"}), ["a", "a ", None]) == {
        "a": "A",
        "a ": "a ",
        None: None,
    }
    assert applied(spark, lookup_literal("text", {}), ["a"]) == {"a": None}


def test_join_keys_normalize_only_case_and_ascii_spaces(spark):
    keys = {
        " große   Straße ": "GROSSE STRASSE",
        "a\t b": "A\t B",
        "pré\u00a0": "PRÉ\u00a0",
    }
    assert applied(spark, text_key("text"), keys) == keys
    towns = {"Oldburgh": "OLDBURG", "oldburgh": "OLDBURGH", None: None}
    assert applied(spark, town_key("text", {"Oldburgh": "Oldburg"}), towns) == towns


def test_concat_replaces_or_skips_nulls(spark):
    df = frame(spark, "a string, b string", [("x", None), (None, None)])
    assert_same_rows(
        df.select(concat_with_default("a", "b"), concat_non_null("a", "b")),
        [("x, NA", "x"), ("NA, NA", "")],
    )


def test_fill_template_escapes_values_once_and_preserves_template_markup(spark):
    text = """<i>"Tom" & {Jerry}'s &amp; $1 \\</i>"""
    escaped = html.escape(text).replace("&#x27;", "&#39;")
    label = fill_template("<b>{text}</b> {{}}", missing="unknown", escape=True)
    assert applied(spark, label, [text, None]) == {
        text: f"<b>{escaped}</b> {{}}",
        None: "<b>unknown</b> {}",
    }
    assert applied(spark, fill_template("{text}"), [text]) == {text: text}


def test_array_consecutive_pairs_and_combinations(spark):
    df = frame(spark, "items array<int>", [[[]], [[1]], [[1, 2, 3]]])
    assert_same_rows(df.select(F.inline(consecutive_pairs("items"))), [(1, 2), (2, 3)])
    assert_same_rows(
        df.select(F.inline(combinations("items"))), [(1, 2), (1, 3), (2, 3)]
    )


def test_name_parsing_puts_surname_last_for_all_formats(spark):
    expected_tokens = {
        "Almira B. Stovelby": ["ALMIRA", "B", "STOVELBY"],
        "Miss A. Stovelby": ["A", "STOVELBY"],
        "Stovelby A": ["A", "STOVELBY"],
        "A.B. Stovelby & Co.": ["A", "B", "STOVELBY"],
        'Noël "Nat" O\'Hem?': ["NOËL", "O'HEM"],
        "Mrs. Missel (2nd)": ["MISSEL"],
        "-": [],
    }
    assert applied(spark, tokenize_name("text"), expected_tokens) == expected_tokens
    assert applied(spark, honorific("text"), ["Mrs. Hem", "Missel A"]) == {
        "Mrs. Hem": "MRS",
        "Missel A": "",
    }
    assert applied(spark, given_name_variants(F.split("text", " ")), ["ADA B"]) == {
        "ADA B": ["ADA B", "ADA", "A B", "A", ""]
    }
