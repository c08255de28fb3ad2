"""Transducers that deobfuscate identifiers while tracking offsets into the original text.

A transducer is a function that takes a text and yields edits in offset order. ``normalise`` chains
them, running each on the output of the previous one, and keeps an offset map for every step.
"""

import re
import string
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import chain, pairwise

from recordlens.llm.privacy.top_levels import TOP_LEVEL_DOMAINS
from recordlens.llm.spans import Edit, apply_edits

# Cyrillic and Greek letters, dashes and a full stop, mapped to their ASCII lookalikes.
_HOMOGLYPHS = {
    "АВЕКМНОРСТХУІЈЅ": "ABEKMHOPCTXYIJS",
    "аеорсухіјѕԁһӏ": "aeopcyxijsdhl",
    "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ": "ABEZHIKMNOPTYX",
    "αικνορυ": "aikvopu",
    "‐‑‒–−。": "-----.",
}
# The digits from 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)

_NAME_TO_DIGIT = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
_AT = "at|arroba|arobase"
_DOT = "dot|punkt|punto|[.]"
_OPEN, _CLOSE = r"[\[({<] *+", r" *+[\])}>]"
_SEPARATOR = "(?:_| (?<!  ) *+)"
_OBFUSCATED_DOT = f" *+{_OPEN}(?:{_DOT}){_CLOSE} *+|{_SEPARATOR}(?:{_DOT}){_SEPARATOR}"
_DIGIT_SEPARATORS = " ,.()-"
_USERNAME_CHARS = string.ascii_lowercase + string.digits + "._"

_INVISIBLE = re.compile(
    r"[\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}-\N{RIGHT-TO-LEFT MARK}\N{WORD JOINER}\N{BOM}]+"
)
_NON_LATIN = re.compile(r"[^\x00-\x9f\xa1-\N{LATIN SMALL LETTER Y WITH STROKE}]+")
_DIGIT_NAME = re.compile(rf"\b(?:{'|'.join(_NAME_TO_DIGIT)})\b")
_SPELLED_PLUS = re.compile(r"plus(?<!\wplus) ++(?=[0-9])")
_BRACKETED_SIGN = re.compile(f"{_OPEN}(?:(?P<at>{_AT}|@)|{_DOT}){_CLOSE} *+")
_BARE_SIGN = re.compile(
    f"{_SEPARATOR}(?:(?P<at>{_AT})|(?P<sign>@)|{_DOT}){_SEPARATOR}(?=[a-z0-9])"
)
_LABEL = re.compile("[a-z0-9-]++")
_NEXT_LABEL = re.compile(
    f"(?:[.]|(?P<disguised>{_OBFUSCATED_DOT}))(?P<label>{_LABEL.pattern})"
)
_USERNAME_HINT = re.compile("[a-z][0-9._]")
_TLD_SET = frozenset(TOP_LEVEL_DOMAINS)


def _build_ascii_fold_table() -> dict[int, str]:
    """Build a translation table from code points to their single-character ASCII equivalents."""
    table = {}
    for code_point in range(0xA0, 0x20000):
        folded = str(
            unicodedata.decimal(
                chr(code_point), unicodedata.normalize("NFKC", chr(code_point))
            )
        )
        if len(folded) == 1 and folded.isascii():
            table[code_point] = folded
    for homoglyphs, ascii_chars in _HOMOGLYPHS.items():
        table.update(zip(map(ord, homoglyphs), ascii_chars, strict=True))
    return table


_ASCII_FOLD_TABLE = _build_ascii_fold_table()


class OffsetMap:
    """Maps offsets in an edited text back to offsets in the text before the edits."""

    def __init__(self, edits: Sequence[Edit]) -> None:
        self._edits = [(0, 0, ""), *edits]
        self._new_starts, shift = [], 0
        for start, end, replacement in self._edits:
            self._new_starts.append(start + shift)
            shift += len(replacement) - (end - start)

    def source(self, start: int, end: int) -> tuple[int, int]:
        """Return the smallest span of the source text that produced the given non-empty span."""
        first = bisect_right(self._new_starts, start) - 1
        last = bisect_left(self._new_starts, end) - 1
        start_delta = self._beyond(first, start)
        end_delta = self._beyond(last, end)
        return (
            (
                self._edits[first][0]
                if start_delta < 0
                else self._edits[first][1] + start_delta
            ),
            self._edits[last][1] + max(end_delta, 0),
        )

    def _beyond(self, edit_index: int, offset: int) -> int:
        return offset - self._new_starts[edit_index] - len(self._edits[edit_index][2])


def fold_characters(text: str) -> str:
    """Fold homoglyphs to ASCII and lowercase the text, preserving character offsets."""
    if not text.isascii():
        text = _NON_LATIN.sub(lambda match: match[0].translate(_ASCII_FOLD_TABLE), text)
    # U+0130 is the only letter that gets longer when lowercased, which would shift offsets.
    return text.replace("İ", "i").lower()


def invisible_characters(text: str) -> Iterator[Edit]:
    """Yield edits that remove soft hyphens and zero-width characters."""
    if not text.isascii():
        yield from ((*match.span(), "") for match in _INVISIBLE.finditer(text))


def bare_signs(text: str) -> Iterator[Edit]:
    """Close up ``ann at example dot org`` and ``ann @ example . org``.

    "At" is an everyday word. It counts only ahead of a likely domain, and only if that has a
    disguised dot too or the word before looks like a user name.
    """
    cursor = 0
    for match in _BARE_SIGN.finditer(text):
        start, end = match.span()
        if not match["at"]:
            yield start, end, "@" if match["sign"] else "."
        elif start >= cursor:
            prefix = text[cursor:start]
            prev_word = prefix[len(prefix.rstrip(_USERNAME_CHARS)) :]
            is_username = prev_word[-1:].isalnum() and bool(
                _USERNAME_HINT.search(prev_word)
            )
            cursor, is_domain = _match_domain(text, end, is_username)
            if is_domain:
                yield start, end, "@"


def _match_domain(text: str, start: int, has_email_hint: bool) -> tuple[int, bool]:
    """Return the end offset of the labels at ``start`` and whether they form a domain.

    Unless ``has_email_hint`` is true, the domain must contain an obfuscated dot.
    """
    end = _LABEL.match(text, start).end()
    is_domain = False
    while match := _NEXT_LABEL.match(text, end):
        has_email_hint = has_email_hint or bool(match["disguised"])
        end = match.end()
        is_domain = is_domain or has_email_hint and match["label"] in _TLD_SET
    return end, is_domain and not text.startswith("@", end)


def bracketed_signs(text: str) -> Iterator[Edit]:
    """Close up ``ann [at] example(dot)org``."""
    cursor = 0
    for match in _BRACKETED_SIGN.finditer(text):
        start = cursor + len(text[cursor : match.start()].rstrip(" "))
        cursor = match.end()
        yield start, cursor, "@" if match["at"] else "."


def spelled_digits(text: str, beside_numerals: bool) -> Iterator[Edit]:
    """Yield edits that convert spelled-out digits, such as ``five five-one two`` to ``55-12``.

    A digit name is converted only if it is next to another one or, with ``beside_numerals``, next
    to a numeral, as in ``5 five-12``.
    """
    matches = list(_DIGIT_NAME.finditer(text))
    bounds = [0, *chain.from_iterable(match.span() for match in matches), len(text)]
    gaps = [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
    number_chars = _DIGIT_SEPARATORS + string.digits
    are_joined = [False, *[not gap.strip(number_chars) for gap in gaps[1:-1]], False]
    for match, (before, after), (joins_prev, joins_next) in zip(
        matches, pairwise(gaps), pairwise(are_joined)
    ):
        follows_digit = joins_prev or before.rstrip(_DIGIT_SEPARATORS)[-1:].isdigit()
        precedes_digit = joins_next or after.lstrip(_DIGIT_SEPARATORS)[:1].isdigit()
        if (
            joins_prev
            or joins_next
            or beside_numerals
            and (follows_digit or precedes_digit)
        ):
            # Drop spaces and commas between digits so that "19 two" can be part of an IP address.
            head = before.rstrip(" ,")
            tail = after.lstrip(" ,") or after
            start = match.start() - follows_digit * (len(before) - len(head))
            yield start, match.end() + precedes_digit * (
                len(after) - len(tail)
            ), _NAME_TO_DIGIT[match[0]]


def spelled_plus(text: str) -> Iterator[Edit]:
    """Yield edits that convert ``plus 44`` to ``+44``."""
    return ((*match.span(), "+") for match in _SPELLED_PLUS.finditer(text))


def normalise(
    text: str, beside_numerals: bool = True
) -> tuple[str, Callable[[int, int], tuple[int, int]]]:
    """Return the deobfuscated text and a function that maps its spans back to original offsets."""
    text, offset_maps = fold_characters(text), []
    convert_digits = partial(spelled_digits, beside_numerals=beside_numerals)
    for transducer in (
        invisible_characters,
        bare_signs,
        bracketed_signs,
        convert_digits,
        spelled_plus,
    ):
        if edits := list(transducer(text)):
            text = apply_edits(text, edits)
            offset_maps.append(OffsetMap(edits))

    def to_source_span(start: int, end: int) -> tuple[int, int]:
        for offset_map in reversed(offset_maps):
            start, end = offset_map.source(start, end)
        return start, end

    return text, to_source_span
