"""String expressions for delimited lists, value mapping, concatenation and templating."""

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING = "NA"
LIST_SEPARATOR = "; "

# Reserved HTML characters and their entities. The ampersand must be replaced first.
_HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#39;"}


def pieces(text: Column | str) -> Column:
    """Split a delimited string into an array, keeping items unmodified, including empty ones."""
    # Skip the split for the common single-item case, since it compiles a regex for every row.
    is_single = ~F.contains(text, F.lit(LIST_SEPARATOR))
    return F.when(is_single, F.array(text)).otherwise(F.split(text, LIST_SEPARATOR))


def split_distinct(text: Column | str) -> Column:
    """Return the distinct non-empty items of a delimited string."""
    return F.array_remove(F.array_distinct(pieces(text)), "")


def first_list_item(text: Column | str) -> Column:
    """Return the first item of a delimited string."""
    return F.substring_index(text, LIST_SEPARATOR, 1)


def lookup_literal(key: Column | str, mapping: Mapping[str, str]) -> Column:
    """Look up a key in a small literal map, returning null if there is no exact match."""
    map_col = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.try_element_at(map_col.cast("map<string,string>"), key)


def replace_values(text: Column | str, mapping: Mapping[str, str]) -> Column:
    """Replace values found in ``mapping``. Unmapped values and nulls pass through."""
    return F.coalesce(lookup_literal(text, mapping), text)


def to_string_or_default(value: Column | str, missing: str = MISSING) -> Column:
    """Cast a value to string, replacing null with ``missing``."""
    column = F.col(value) if isinstance(value, str) else value
    return F.coalesce(column.cast("string"), F.lit(missing))


def concat_with_default(
    *parts: Column | str, separator: str = ", ", missing: str = MISSING
) -> Column:
    """Concatenate the parts, replacing each null with ``missing``."""
    return F.concat_ws(
        separator, *[to_string_or_default(part, missing) for part in parts]
    )


def concat_non_null(*parts: Column | str, separator: str = ", ") -> Column:
    """Concatenate the non-null parts, returning an empty string if there are none."""
    return F.concat_ws(separator, *parts)


def replace_substrings(text: Column | str, replacements: Mapping[str, str]) -> Column:
    """Replace all occurrences of each literal substring, applying the replacements in order."""
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def escape_html(text: Column | str) -> Column:
    """Escape text for use in an HTML element or a quoted attribute."""
    return replace_substrings(text, _HTML_ENTITIES)


def fill_template(
    template: str,
    fields: Mapping[str, Column | str] | None = None,
    missing: str = MISSING,
    escape: bool = False,
) -> Column:
    """Fill each ``{field}`` placeholder from ``fields``, falling back to the column of that name.

    The result is never null. ``escape`` applies HTML escaping to the values, not to the template.
    """
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if name:
            value = to_string_or_default((fields or {}).get(name, name), missing)
            parts.append(escape_html(value) if escape else value)
    return F.concat(*parts)


def words(text: Column | str) -> Column:
    """Split text into uppercase alphanumeric tokens. Null returns an empty array."""
    return F.regexp_extract_all(
        F.upper(to_string_or_default(text, "")), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
