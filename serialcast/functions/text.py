"""Column functions for display text, genre tokens, pasted ids and typed prices.

All are built-in column expressions (no Python per row). Spark's ``trim`` only
removes U+0020 and its ``\\d`` is ASCII, so white space and digits use the
Unicode-aware classes ``(?U)\\s`` and ``\\p{Nd}``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from serialcast.constants import DEFAULT_PRICE

# Invisible marks stripped from display text ends: byte-order mark, zero-width space.
_EDGE_MARKS = "\ufeff\u200b"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Removes Unicode white space (tabs and U+3000 included) from both ends."""
    return F.regexp_replace(_col(c), r"(?U)\A\s+|\s+\z", "")


def clean_text(c: Column | str) -> Column:
    """NULL becomes ''; then edge marks, then white space, are stripped from both ends, once each."""
    marks = f"[{_EDGE_MARKS}]"
    no_marks = F.regexp_replace(F.coalesce(_col(c), F.lit("")), f"\\A{marks}+|{marks}+\\z", "")
    return strip_space(no_marks)


def tokenize_genres(c: Column | str) -> Column:
    """Comma-split tokens, each stripped of white space, empty ones dropped; NULL gives []."""
    parts = F.split(F.coalesce(_col(c), F.lit("")), ",")
    return F.filter(F.transform(parts, strip_space), lambda t: t != "")


def genre_tokens_keep_empty(c: Column | str) -> Column:
    """Comma-split tokens stripped of white space, empty tokens kept (NULL stays NULL)."""
    return F.transform(F.split(_col(c), ","), strip_space)


def extract_id(c: Column | str) -> Column:
    """The longest run of four or more Unicode decimal digits (first on a tie), or NULL."""
    runs = F.regexp_extract_all(_col(c), F.lit(r"\p{Nd}{4,}"), 0)
    longest = F.aggregate(
        runs, F.lit(""), lambda acc, x: F.when(F.length(x) > F.length(acc), x).otherwise(acc)
    )
    return F.when(longest != "", longest)


def search_form(c: Column | str) -> Column:
    """Text as search compares it: lower-cased with every U+0020 deleted (NULL is '')."""
    return F.replace(F.lower(F.coalesce(_col(c), F.lit(""))), F.lit(" "), F.lit(""))


def parse_price(c: Column | str, default: int = DEFAULT_PRICE) -> Column:
    """Typed unit price: NULL is the default; trimmed, commas removed, '' is 0, ASCII digits only.

    Anything else (or a number beyond a long) is NULL, meaning invalid.
    """
    text = F.replace(strip_space(_col(c)), F.lit(","), F.lit(""))
    digits = F.when(text == "", F.lit(0).cast("long")).when(
        text.rlike("^[0-9]+$"), text.try_cast("long")
    )
    return F.when(_col(c).isNull(), F.lit(int(default)).cast("long")).otherwise(digits)
