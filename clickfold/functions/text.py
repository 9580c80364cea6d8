"""Expressions that extract dimension values from clicks and normalize them for matching."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum stored length of each dimension's values, in characters.
LENGTH_LIMITS = {"browser": 50, "os": 50, "country": 50, "referrer": 100}

_COMBINING_ACCENTS = "".join(map(chr, range(0x0300, 0x0370)))
_LATIN_GREEK_CYRILLIC = (range(0x00C0, 0x0530), range(0x1E00, 0x2000))


@cache
def _build_accent_table() -> tuple[str, str]:
    """Build the ``translate`` arguments that map accented letters to base letters and drop combining accents."""
    base_letters = {}
    for letter in (
        chr(code_point) for block in _LATIN_GREEK_CYRILLIC for code_point in block
    ):
        base, *marks = unicodedata.normalize("NFD", letter)
        if base.isalpha() and marks:
            base_letters[letter] = base
    return "".join(base_letters) + _COMBINING_ACCENTS, "".join(base_letters.values())


def strip_accents(text: Column | str) -> Column:
    """Remove accents from ``text``. ASCII text, the common case, skips the per-character lookup."""
    text = F.col(text) if isinstance(text, str) else text
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, text).otherwise(F.translate(text, *_build_accent_table()))


def match_key(text: Column | str) -> Column:
    """Return a normalized key that ignores case, accents and trailing spaces.

    The key is a plain string rather than a collated one, so grouping by it still uses hash aggregation.
    """
    return F.upper(F.rtrim(strip_accents(text)))


def untruncated_text(dimension: str) -> Column:
    """Return a click's ``dimension`` value before truncation. For a referrer, this is the part before the third '/'."""
    return (
        F.substring_index(dimension, "/", 3)
        if dimension == "referrer"
        else F.col(dimension)
    )


def length_limit(dimension_col: str) -> Column:
    """Look up the length limit for the dimension name stored in the column ``dimension_col``."""
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {limit}" for name, limit in LENGTH_LIMITS.items()
    )
    return F.expr(f"CASE {dimension_col} {when_clauses} END")


def dimension_text(dimension: str) -> Column:
    """Return a click's ``dimension`` value, truncated to the maximum length stored in the dictionary."""
    return F.substring(untruncated_text(dimension), 1, LENGTH_LIMITS[dimension])


def referrer_origin() -> Column:
    """Return a click's referrer origin, including scheme and port. '' and 'direct' are treated as ordinary origins."""
    return F.rtrim(dimension_text("referrer"))


def normalized_origin() -> Column:
    """Lowercase :func:`referrer_origin` and strip accents to get a canonical value without a dictionary lookup."""
    return F.lower(strip_accents(referrer_origin()))


def origin_host(origin: Column | str) -> Column:
    """Extract the lowercase host from an origin, dropping the scheme, the port and one leading 'www.'."""
    return F.regexp_extract(
        F.trim(F.lower(origin)), r"^(?:[a-z]+://)?(?:www\.)?([^/:?#]*)", 1
    )
