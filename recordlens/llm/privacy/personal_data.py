"""Detection of plain or obfuscated email addresses, IP addresses, card numbers and phone numbers.

Each text is scanned both as is and after transducers have normalised homoglyphs, spelled-out digits
and at/dot obfuscation. Spans found in the normalised text are mapped back to their original
offsets. All scans run in linear time, even on long runs of digits or letters.
"""

import re
import string
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from recordlens.llm.columns import make_arrow_udf, null_to_empty
from recordlens.llm.privacy.transducers import normalise
from recordlens.llm.spans import SPANS_TYPE, Span, redact

PII_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD_AND_SEPARATOR = re.compile(r"(\w*)[ ,.()-]*")
_ARTICLES = ("one", "un", "uno")


def find_personal_data(
    docs: DataFrame, text: str = "text", output: str = "spans"
) -> DataFrame:
    """Add a column of PII spans, sorted by kind (in ``PII_KINDS`` order) and then by start offset.

    Each span has a ``kind`` and ``start`` and ``end`` offsets into the original text. ``by_rule``
    is false if it matched only after normalisation. Spans may overlap, for example when a phone
    number contains an IP address.

    Rows are scanned independently with no shuffle, so duplicate rows get identical spans and empty
    input gives empty output. Null or empty text has no spans. If the column named by ``output``
    exists it is overwritten; all other columns pass through.
    """
    return docs.withColumn(
        output, make_arrow_udf(personal_spans, SPANS_TYPE)(null_to_empty(text))
    )


def redact_personal_data(
    docs: DataFrame, text: str = "text", output: str = "spans"
) -> DataFrame:
    """Run ``find_personal_data`` and replace each span in the text with its kind."""
    return find_personal_data(docs, text, output).withColumn(text, redact(text, output))


def personal_spans(text: str) -> list[tuple[str, int, int, bool]]:
    """Return the PII spans in a single text as ``(kind, start, end, by_rule)`` tuples."""
    rule_spans = set(_find_identifiers(text))
    spans, (normalised, to_source_span) = set(rule_spans), normalise(text)
    if normalised != text.lower():
        # A lone digit name next to a number may be another digit or an ordinary word, so try both.
        spans.update(
            _find_obfuscated_identifiers(*normalise(text, beside_numerals=False))
        )
        extended_spans = _find_obfuscated_identifiers(normalised, to_source_span)
        spans |= {
            span for span in extended_spans if _trim_articles(text, *span) not in spans
        }
    sorted_spans = sorted(spans, key=lambda span: (PII_KINDS.index(span[0]), span[1:]))
    return [(*span, span in rule_spans) for span in sorted_spans]


def _find_obfuscated_identifiers(
    normalised: str, to_source_span: Callable
) -> Iterator[Span]:
    for kind, start, end in _find_identifiers(normalised):
        # Require a plausible TLD so that "meet @ 5.30" is not reported as an email address.
        if (
            kind != "email"
            or normalised[end - 2 : end].isalpha()
            or ".xn--" in normalised[start:end]
        ):
            yield kind, *to_source_span(start, end)


def _trim_articles(text: str, kind: str, start: int, end: int) -> Span:
    """Trim a leading or trailing "one", "un" or "uno" from a span, as it may not be a digit."""
    first, last = (
        _WORD_AND_SEPARATOR.match(text[start:end][::step]) for step in (1, -1)
    )
    start += first.end() * (first[1].lower() in _ARTICLES)
    return kind, start, end - last.end() * (last[1][::-1].lower() in _ARTICLES)


def _find_identifiers(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each kind, dropping invalid ones."""
    yield from _find_emails(text)
    numeric_rules = (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    for kind, pattern, is_valid in numeric_rules:
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans by scanning backwards from each domain.

    A single regex would retry the match from every letter of the local part.
    """
    min_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        min_start = domain.start()
        if start < domain.start():
            min_start = domain.end()
            yield "email", start, domain.end()


def _extract_digits(number: str) -> list[int]:
    return [int(character) for character in number if character.isdigit()]


def _is_ip(address: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in address.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(number: str) -> bool:
    """Return whether a number has 16 to 19 digits and a valid Luhn checksum."""
    digits = _extract_digits(number)
    doubled = [sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]]
    return 16 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _is_phone(number: str) -> bool:
    return 8 <= len(_extract_digits(number)) <= 15
