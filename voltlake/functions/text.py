"""Text standardisation. Trimming removes spaces only, and case conversion follows Unicode rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word delimiters besides the space: other ASCII whitespace, and ASCII punctuation except "'".
WORD_BREAK_PATTERN = r"([\s\p{Punct}&&[^ ']])"


def upper_trim(text: Column | str) -> Column:
    return F.upper(F.trim(text))


def title_case(text: Column | str) -> Column:
    """Trim a place name and capitalise each word: ``" o'fallon-EAST"`` becomes ``"O'fallon-East"``.

    ``initcap`` only splits words on spaces, so a temporary space is inserted after the other delimiters.
    """
    spaced = F.regexp_replace(F.lower(F.trim(text)), WORD_BREAK_PATTERN, "$1 ")
    return F.regexp_replace(F.initcap(spaced), f"{WORD_BREAK_PATTERN} ", "$1")


def is_null_or_empty(text: Column) -> Column:
    """Return whether a string is null or empty. Whitespace-only strings do not count as empty."""
    return text.isNull() | (text == "")
