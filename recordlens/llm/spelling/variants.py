"""Group rare spellings under more frequent words at edit distance one.

Every prefix of a word is a node in a trie, and every suffix is a node in the trie of reversed
words. A *slot* is a (prefix, suffix) node pair that serves as a blocking key. A word fills the
slots formed by deleting one of its code points, and leaves open those where one could be inserted.
Two words that fill the same slot differ by one substitution, and a word that fills a slot another
leaves open is one code point longer. Nodes are unique IDs rather than hashes, so matches are exact
and need no verification.

A slot is filled by at most one word per letter of the alphabet, however many words share a prefix
or suffix. Words are aggregated per slot and never joined pairwise.
"""

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordlens.llm.spelling.trie import build_trie_paths
from recordlens.operators.joins import join_lookup
from recordlens.sources.scratch import Store, checkpoint, temporary_tables

# ASCII letters and the upper quarter of Latin-1.
LATIN_WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"

# Marker prefixes that let the forward and reversed tries share one root.
_FORWARD, _REVERSED = ">", "<"


def explode_words(docs: DataFrame, pattern: str = LATIN_WORD_PATTERN) -> DataFrame:
    """Return a ``doc_id`` and ``word`` per pattern match in the full ``text``, lowercasing A to Z.

    Null or empty text yields no rows. Input rows are not deduplicated. Other columns are ignored.
    """
    tokens = docs.select(
        "doc_id", F.explode(F.regexp_extract_all("text", F.lit(pattern), 0))
    )
    token = F.col("col")
    # ``lower`` is many times faster than ``translate``, but is only equivalent for ASCII.
    word = (
        F.when(F.octet_length(token) == F.length(token), F.lower(token))
        .when(
            token.rlike("[A-Z]"),
            F.translate(token, string.ascii_uppercase, string.ascii_lowercase),
        )
        .otherwise(token)
    )
    return tokens.select("doc_id", word.alias("word"))


def count_words(
    occurrences: DataFrame, min_length: int = 5, min_count: int = 3
) -> DataFrame:
    """Return the count ``n`` of each ``word`` meeting the minimum code point length and count."""
    counts = occurrences.groupBy("word").agg(F.count("*").alias("n"))
    # A single predicate prevents pushdown, so length is checked per word, not per occurrence.
    return counts.filter(
        F.least(F.length("word") - min_length, F.col("n") - min_count) >= 0
    )


def group_spellings(words: DataFrame, dominance: float = 2) -> DataFrame:
    """Map each ``word``, given its count ``n``, to its most likely intended spelling.

    Two words are *neighbours* if they differ by one inserted, deleted or substituted code point. A
    word's ``form`` is its most frequent neighbour, with ties broken by code point order, provided
    that neighbour is at least ``dominance`` times as frequent.

    Words may be of any length. Counts of duplicate words are summed. Null words and words without
    a positive count are dropped, other columns are ignored, and empty input yields no rows.

    Returns:
        One row per ``word``: its ``form`` or null; ``root``, the end of its chain of forms; ``n``;
        ``n_near``, its number of neighbours; and ``form_n``, the count of the form.
    """
    if not dominance > 1:
        raise ValueError(
            "dominance must be above 1, or two words could be each other's form"
        )
    with temporary_tables(words.sparkSession) as store:
        word_counts = words.groupBy("word").agg(F.sum("n").alias("n"))
        entries = store(_entries(store(word_counts.filter("n > 0")).dropna(), store))
        with_neighbours = join_lookup(
            entries.select("word", "id", "n"), _aggregate_neighbours(entries), "id"
        )
        form_id = F.when(
            F.col("best.n") >= dominance * F.col("n"), -F.col("best.precedence")
        )
        form_links = store(
            with_neighbours.select(
                "word", "id", "n", "n_near", form_id.alias("form_id")
            )
        )

        forms = form_links.select("id", "word", "n").toDF("form_id", "form", "form_n")
        roots = form_links.select("id", "word").toDF("root_id", "root")
        resolved = join_lookup(
            join_lookup(_resolve_roots(form_links, store), forms, "form_id"),
            roots,
            "root_id",
        )
        grouped = join_lookup(form_links.drop("form_id"), resolved, "id").withColumns(
            {"root": F.coalesce("root", "word"), "n_near": F.zeroifnull("n_near")}
        )
        return checkpoint(
            grouped.select("word", "form", "root", "n", "n_near", "form_n")
        )


def _entries(words: DataFrame, store: Store) -> DataFrame:
    """Add an ``id`` in code point order, prefix nodes (``heads``) and suffix nodes (``tails``).

    Both arrays start with the node of the empty string and advance one code point per element.
    """
    keys = F.concat(F.lit(_FORWARD), "word"), F.concat(
        F.lit(_REVERSED), F.reverse("word")
    )
    paths = build_trie_paths(
        words.select(F.explode(F.array(*keys)).alias("key")), store
    )
    is_forward = F.col("key").startswith(_FORWARD)
    stripped_key = F.substr("key", F.lit(2))
    prefixes = (
        paths.filter(is_forward)
        .select(stripped_key, "node", "path")
        .toDF("word", "id", "heads")
    )
    suffixes = (
        paths.filter(~is_forward)
        .select(F.reverse(stripped_key), "path")
        .toDF("word", "tails")
    )
    # The arrays are far larger in memory than on disk, so force a sort-merge join over a broadcast.
    return words.join(prefixes.hint("merge"), "word").join(
        suffixes.hint("merge"), "word"
    )


def _slots(entries: DataFrame) -> DataFrame:
    """Explode words into (``head``, ``tail``) slots, omitting those no other word can share.

    Deleting any letter from a run of repeats gives the same word, so ``ends_run`` flags only the
    last one.
    """
    letters = F.split("word", "")
    differs_from_next = F.zip_with(
        letters, F.slice(letters, 2, F.length("word")), lambda a, b: a != b
    )
    annotated = entries.select(
        "*", F.length("word").alias("length"), differs_from_next.alias("changes")
    )
    positions = annotated.select("*", F.posexplode("heads").alias("place", "head"))
    slots = positions.withColumn("fills", F.explode(F.lit([True, False])))
    suffix_node = F.get(
        "tails", F.col("length") - F.col("place") - F.col("fills").cast("int")
    )
    ends_run = F.col("fills") & F.coalesce(F.get("changes", "place"), F.lit(True))
    return slots.select(
        "id",
        "n",
        "head",
        suffix_node.alias("tail"),
        "fills",
        ends_run.alias("ends_run"),
    ).filter(F.isnotnull("tail"))


def _aggregate_neighbours(entries: DataFrame) -> DataFrame:
    """Return the neighbour count ``n_near`` and ``best`` candidate per ``id`` that has neighbours.

    The candidates include the word itself.
    """
    slot_window = Window.partitionBy("head", "tail")
    fills = F.col("fills")
    ends_run = F.col("ends_run")
    substitutions = F.count_if(fills).over(slot_window) - 1
    deletions = F.count_if(~fills).over(slot_window)
    insertions = F.count_if(ends_run).over(slot_window)
    neighbour_count = F.when(
        fills, substitutions + F.when(ends_run, deletions).otherwise(0)
    ).otherwise(insertions)
    # All words in a slot are neighbours of each other.
    best = F.max(F.struct("n", F.negative("id").alias("precedence"))).over(slot_window)
    matches = (
        _slots(entries)
        .select("id", neighbour_count.alias("near"), best.alias("best"))
        .filter("near > 0")
    )
    return matches.groupBy("id").agg(
        F.sum("near").alias("n_near"), F.max("best").alias("best")
    )


def _resolve_roots(form_links: DataFrame, store: Store) -> DataFrame:
    """Find the ``root_id`` of each ``id`` that has a ``form_id``, using pointer jumping."""
    pointers = form_links.filter(F.isnotnull("form_id")).selectExpr(
        "id", "form_id", "form_id AS root_id"
    )
    while True:
        next_hops = pointers.select("id", "root_id").toDF("root_id", "further")
        jumped = store(join_lookup(pointers, next_hops, "root_id"))
        pointers = jumped.select(
            "id", "form_id", F.coalesce("further", "root_id").alias("root_id")
        )
        if jumped.filter(F.isnotnull("further")).isEmpty():
            return pointers
