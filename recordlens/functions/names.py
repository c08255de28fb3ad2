"""Parsing of personal names in the various formats used by ads and directories."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_HONORIFIC = r"\A(MISSES|MISS|MRS|MR|MADAME|WIDOW)\b"
_ANNOTATIONS = r'"[^"]*"|\([^)]*\)?|& *(?:CO|SONS?)\b'
_WORD = r"\p{L}[\p{L}\p{M}'’-]*"


def honorific(name: Column | str) -> Column:
    """Extract a leading honorific such as ``MISS`` or ``MRS``, or an empty string if absent."""
    return F.regexp_extract(F.upper(name), _HONORIFIC, 1)


def tokenize_name(name: Column | str) -> Column:
    """Split a name into uppercase words and initials, with the surname last.

    Honorifics, quoted nicknames, parenthetical remarks and ``& Co.`` are removed, and surname-first
    entries such as ``Stovelby A`` are reordered.
    """
    stripped = F.regexp_replace(F.upper(name), f"{_HONORIFIC}|{_ANNOTATIONS}", " ")
    reordered = F.regexp_replace(
        stripped, rf"\A *({_WORD}),?((?: +\p{{L}}\.?)++) *\z", "$2 $1"
    )
    return F.regexp_extract_all(reordered, F.lit(_WORD), 0)


def given_name_variants(given_names: Column) -> Column:
    """Return the distinct printed variants of an array of given names, from full to omitted."""
    initials = F.transform(given_names, lambda word: F.substring(word, 1, 1))
    forms = [given_names, F.slice(given_names, 1, 1), initials, F.slice(initials, 1, 1)]
    return F.array_distinct(
        F.array(*[F.array_join(form, " ") for form in forms], F.lit(""))
    )


def given_name_style(variant: Column) -> Column:
    """Classify a variant as ``names``, ``name``, ``initials``, ``initial`` or ``none``."""
    is_spelt_out = variant.rlike(r"\A\S\S")
    has_multiple = variant.contains(" ")
    return (
        F.when(variant == "", "none")
        .when(is_spelt_out, F.when(has_multiple, "names").otherwise("name"))
        .otherwise(F.when(has_multiple, "initials").otherwise("initial"))
    )
