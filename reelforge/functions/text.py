"""Text cleaning and normalisation for name matching."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def split_comma_list(text: Column | str) -> Column:
    """Split a comma-separated list without trimming items or dropping empty ones."""
    return F.split(text, ",")


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` only removes plain spaces."""
    return F.regexp_replace(text, r"(?U)\A\s+|(?<!\s)\s++\z", "")


def squeeze_space(text: Column) -> Column:
    """Collapse each run of Unicode whitespace to a single space and trim the result."""
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def clean_text(text: Column, collapse: bool = True) -> Column:
    """Remove line feeds and surrounding whitespace; if ``collapse`` is set, also collapse repeated spaces."""
    single_line = F.translate(text, "\n", "")
    return strip_whitespace(
        F.regexp_replace(single_line, " {2,}", " ") if collapse else single_line
    )


def label_key(label: Column, prefix: str = "All") -> Column:
    """Prepend ``prefix`` to the label's leading ASCII letters, or to the full label if it has none or is multi-line."""
    return F.concat(
        F.lit(prefix), F.regexp_replace(label, r"\A([A-Za-z]++)[^\n]*\z", "$1")
    )


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def match_form(name: Column | str) -> Column:
    """Normalise a name for matching: lowercase ASCII letters and remove non-alphanumeric ASCII characters."""
    return ascii_lower(F.regexp_replace(name, r"[\p{ASCII}&&[^A-Za-z0-9]]+", ""))


def trigrams(text: Column | str) -> Column:
    """Return the distinct character trigrams (three consecutive code points)."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"(?s)(?=(...))."), 1))


def words(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric tokens, preserving order."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
