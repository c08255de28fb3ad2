"""Utilities for text spans: zero-based, end-exclusive ranges of code points."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordlens.llm.columns import make_arrow_udf

# ``by_rule`` is true if a regex rule matched the original, unnormalised text.
SPANS_TYPE = "array<struct<kind: string, start: int, end: int, by_rule: boolean>>"

Span = tuple[str, int, int]
Edit = tuple[int, int, str]


def apply_edits(text: str, edits: Iterable[Edit]) -> str:
    """Apply edits, which must be sorted by start offset.

    An edit that starts inside an earlier one is merged into it, and its replacement is ignored.
    """
    parts, cursor = [], 0
    for start, end, replacement in edits:
        if start >= cursor:
            parts += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def redact(text: Column | str, spans: Column | str) -> Column:
    """Replace each span in the text with its kind, such as ``<EMAIL>``. Null text stays null."""

    def redact_text(value: str | None, row_spans: list[dict]) -> str | None:
        sorted_spans = sorted(row_spans, key=lambda span: (span["start"], -span["end"]))
        edits = [
            (span["start"], span["end"], f"<{span['kind'].upper()}>")
            for span in sorted_spans
        ]
        return value and apply_edits(value, edits)

    return make_arrow_udf(redact_text, "string")(text, spans)


def span_audit_columns(spans: Column | str, kinds: Sequence[str]) -> list[Column]:
    """Return audit columns that summarise a scan without exposing the matched text.

    The columns are the rule match count for each kind; ``base_sha256``, a digest of those matches;
    all ``spans`` as comma-separated ``kind:start:end`` entries; and ``n_added``, the number of
    spans that are not rule matches.
    """

    def format_spans(span_array: Column | str) -> Column:
        entries = F.transform(
            span_array, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    def count_spans(name: str, predicate: Callable[[Column], Column]) -> Column:
        return F.size(F.filter(spans, predicate)).cast("long").alias(name)

    def count_rule_matches(kind: str) -> Column:
        return count_spans(f"n_{kind}", lambda span: span.by_rule & (span.kind == kind))

    return [
        *map(count_rule_matches, kinds),
        F.sha2(format_spans(F.filter(spans, lambda span: span.by_rule)), 256).alias(
            "base_sha256"
        ),
        format_spans(spans).alias("spans"),
        count_spans("n_added", lambda span: ~span.by_rule),
    ]
