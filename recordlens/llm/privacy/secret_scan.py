"""Detection of passwords, access keys and other random-looking credentials.

Three regex rules match secrets with a recognisable format. Other long tokens are scored by the
log-likelihood ratio of two character-level Markov models, and reported with kind ``random`` if they
are much more likely to be a random string than a word or an identifier.
"""

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from recordlens.llm.columns import make_arrow_udf, null_to_empty
from recordlens.llm.privacy.markov import ALPHABET, RandomnessModel
from recordlens.llm.spans import SPANS_TYPE, Span, redact

RULE_KINDS = ("assign", "access", "hex")
SECRET_KINDS = (*RULE_KINDS, "random")
MIN_LENGTH, MIN_BITS = 16, 0.5

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_MIN_ASSIGNED_LENGTH = 6
_ACCESS_KEY = re.compile("AKIA[A-Z0-9]{16,}")
_HEX = re.compile("[0-9a-f]{24,}")


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    text: str = "text",
    output: str = "spans",
    min_length: int = MIN_LENGTH,
    min_bits: float = MIN_BITS,
) -> DataFrame:
    """Add a column of secret spans, sorted by start offset and then in ``SECRET_KINDS`` order.

    The full text is scanned. Each span has a ``kind``, a ``start`` and an ``end``; an assignment's
    span includes the key name. ``by_rule`` is false for model-only detections: tokens of at least
    ``min_length`` characters that score at least ``min_bits`` per character and are not fully
    covered by rule matches.

    Rows are scanned independently with no shuffle, so duplicate rows get identical spans and empty
    input gives empty output. Null or empty text has no spans. If the column named by ``output``
    exists it is overwritten; all other columns pass through.
    """
    scan = partial(secret_spans, model=model, min_length=min_length, min_bits=min_bits)
    return docs.withColumn(
        output, make_arrow_udf(scan, SPANS_TYPE)(null_to_empty(text))
    )


def redact_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    text: str = "text",
    output: str = "spans",
    min_length: int = MIN_LENGTH,
    min_bits: float = MIN_BITS,
) -> DataFrame:
    """Run ``find_secrets`` and replace each span in the text with its kind, whatever its length."""
    scanned = find_secrets(docs, model, text, output, min_length, min_bits)
    return scanned.withColumn(text, redact(text, output))


def secret_spans(
    text: str,
    model: RandomnessModel,
    min_length: int = MIN_LENGTH,
    min_bits: float = MIN_BITS,
) -> list[tuple[str, int, int, bool]]:
    """Return the secret spans in a single text as ``(kind, start, end, by_rule)`` tuples."""
    spans = list(_find_rule_matches(text))
    covered = np.zeros(len(text), bool)
    for _, start, end in spans:
        covered[start:end] = True
    tokens = re.finditer(f"[{ALPHABET}]{{{min_length},}}", text)
    # Skip tokens without letters: long numbers look as random as keys but are rarely secrets.
    if candidates := [token for token in tokens if any(map(str.isalpha, token[0]))]:
        scores = model.bits_per_character([token[0] for token in candidates])
        spans += [
            ("random", *token.span())
            for token, bits in zip(candidates, scores)
            if bits >= min_bits and not covered[token.start() : token.end()].all()
        ]
    spans.sort(key=lambda span: (span[1], SECRET_KINDS.index(span[0])))
    return [(*span, span[0] in RULE_KINDS) for span in spans]


def _find_rule_matches(text: str) -> Iterator[Span]:
    for match in _ASSIGN.finditer(text):
        if len(match[1]) >= _MIN_ASSIGNED_LENGTH:
            yield "assign", *match.span()
    for kind, pattern in ("access", _ACCESS_KEY), ("hex", _HEX):
        yield from ((kind, *match.span()) for match in pattern.finditer(text))
