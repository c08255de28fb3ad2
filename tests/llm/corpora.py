"""Small test corpora. All texts are synthetic."""

import random
import re
import string
from collections.abc import Callable, Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import frame

SCHEMA = "doc_id long, text string, lang string, source string"

# Names that the operators use for intermediate and output columns, plus one that needs quoting.
COLLIDING_COLUMN_NAMES = [
    "row",
    "key",
    "version",
    "_hash",
    "_key",
    "_place",
    "_values",
    "size",
    "count",
    "copies",
    "KEPT",
    "keep",
    "score",
    "spans",
    "n_words",
    "n_lines",
    "removed",
    "length",
    "word",
    "a.b",
]


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"


def random_text(rng: random.Random, num_words: int) -> str:
    """Generate ``num_words`` random words, with repeated word 4-grams being very unlikely."""
    return " ".join("".join(rng.choices("bdklmnaeio", k=4)) for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply random word substitutions, deletions and insertions to a text."""
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = random_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def make_edge_case_documents() -> list[Doc]:
    """Build documents with nulls in every column, empty and long texts, and duplicate rows and IDs."""
    rng = random.Random(7)
    a, b, c, footer = (random_text(rng, num_words) for num_words in (90, 70, 120, 8))
    long_text = "\n".join(random_text(rng, 20) for _ in range(1500))
    return [
        Doc(1, None),
        Doc(2, ""),
        Doc(3, " \t\r\n\x0b\x0c"),
        Doc(4, "\n\n"),
        Doc(5, "12 345"),
        Doc(None, None, None, None),
        Doc(None, a),
        Doc(None, f"{b}\n{footer}", None, "books"),
        Doc(6, "One"),
        Doc(7, "one "),
        Doc(8, "ÉTÉ 😀\xa0x"),
        Doc(9, "éTé 😀\xa0x"),
        Doc(10, f"{a}\n{footer}"),
        Doc(10, f"{a}\n{footer}"),
        Doc(10, f"{footer}\n{c}", "de", None),
        Doc(11, f"{b}\n  {footer.upper()}\r\n{footer}", None, None),
        Doc(12, c, "en", "books"),
        Doc(-5, long_text),
        Doc(2**62, f"{apply_random_edits(rng, long_text, 30)}\n{footer}\n{footer}"),
        Doc(13, long_text),
        Doc(14, "x" * 300_000),
        Doc(15, "la " * 3000),
        Doc(16, "la " * 2000, "en", "😀"),
    ]


def documents(spark: SparkSession, docs: Sequence[Doc]) -> DataFrame:
    """Create a documents DataFrame with an extra column for each of ``COLLIDING_COLUMN_NAMES``."""
    extra_cols = [F.lit(name).alias(name) for name in COLLIDING_COLUMN_NAMES]
    return frame(spark, SCHEMA, docs).repartition(3).select("*", *extra_cols)


def assert_extra_columns_preserved(result_df: DataFrame, *replaced_cols: str) -> None:
    """Assert that column names are unique and extra columns not in ``replaced_cols`` are unchanged."""
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    names = [
        name for name in COLLIDING_COLUMN_NAMES if name.lower() not in replaced_cols
    ]
    assert set(
        map(tuple, result_df.select([f"`{name}`" for name in names]).collect())
    ) == {(*names,)}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))


def brute_force_components(
    ids: Sequence[int | None], items: Sequence, is_linked: Callable
) -> list[tuple[int, int | None]]:
    """Return each item's degree and its connected component's minimum ID, comparing all pairs."""
    adjacency = [set() for _ in items]
    for a, b in combinations(range(len(items)), 2):
        if is_linked(items[a], items[b]):
            adjacency[a].add(b)
            adjacency[b].add(a)

    def find_min_reachable_id(start: int) -> int | None:
        visited, frontier = set(), {start}
        while frontier:
            visited |= frontier
            frontier = set().union(*[adjacency[node] for node in frontier]) - visited
        return min(
            (ids[node] for node in visited if ids[node] is not None), default=None
        )

    return [
        (len(neighbors), find_min_reachable_id(node))
        for node, neighbors in enumerate(adjacency)
    ]
