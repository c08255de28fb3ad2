"""Strictly typed JSON extraction: a value is returned only if it has the requested type.

Documents are parsed as streams and never materialized as trees, so additional properties may be
arbitrarily large and may have duplicate keys.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_object(text: Column | str) -> Column:
    """Wrap the text for the getters below if it is exactly one JSON object, else return null."""
    # Spark ignores anything after the first value. To detect trailing content, wrap the text in an
    # array with a sentinel that must parse as the second element. The sentinel is the text's own
    # hash, so the input cannot forge it.
    sentinel = F.sha2(text, 256)
    wrapped = F.concat(F.lit("["), text, F.lit(',{"_seal":"'), sentinel, F.lit('"}]'))
    items = F.from_json(wrapped, "array<struct<_seal: string>>", _STRICT_JSON_OPTIONS)
    is_object = (F.get(items, 1)["_seal"] == sentinel) & F.regexp_like(
        text, F.lit(r"\A\s*\{")
    )
    return F.when(is_object, F.concat(F.lit("["), text, F.lit("]")))


def get_raw_json(document: Column | str, path: str) -> Column:
    """Return the value at a path as compact JSON."""
    # get_json_object preserves a string's quotes only when it is matched under a wildcard.
    return F.get_json_object(document, path.replace("$", "$[*]", 1))


def get_json_string(document: Column | str, path: str) -> Column:
    """Return the string at a path, or null for any other JSON type."""
    raw_json = get_raw_json(document, path)
    return F.when(raw_json.startswith('"'), F.get_json_object(raw_json, "$"))


def get_json_number(document: Column | str, path: str) -> Column:
    """Return the number at a path. Strings return null, even numeric ones."""
    return get_raw_json(document, path).try_cast("double")
