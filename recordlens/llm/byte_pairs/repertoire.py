"""Pre-tokenise texts using the Unicode 16.0 letter and number classes.

``tiktoken`` 0.14 uses that version and treats all newer characters as symbols. The ``regex`` module
supports a newer version, so without masking it would split texts containing them differently.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import filterfalse

import regex

# Letters and numbers added to Unicode after version 16.0, as hexadecimal code points.
_NEWER_UNICODE_RANGES = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20
    18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F
    2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_UNICODE_CHARS = re.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _NEWER_UNICODE_RANGES
)
_NEWER_UNICODE_PATTERN = re.compile(f"[{_NEWER_UNICODE_CHARS}]")
_NONCHARACTER = "\U0010ffff"


def pretokenize(texts: Sequence[str], pattern: "regex.Pattern") -> Iterator[list[str]]:
    """Return each text's matches, treating letters and numbers newer than Unicode 16.0 as unassigned."""

    def split_masked(text: str) -> list[str]:
        matches = pattern.finditer(_NEWER_UNICODE_PATTERN.sub(_NONCHARACTER, text))
        return [text[match.start() : match.end()] for match in matches]

    non_ascii_text = "".join(filterfalse(str.isascii, texts))
    return map(
        (
            split_masked
            if _NEWER_UNICODE_PATTERN.search(non_ascii_text)
            else pattern.findall
        ),
        texts,
    )
