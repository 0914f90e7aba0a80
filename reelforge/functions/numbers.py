"""Parse numbers from strings. Malformed values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE_NUMBER = r"\A-?[0-9]{1,18}(\.0+)?\z"
_DECIMAL = r"[0-9]+(?:\.[0-9]+)?"


def parse_digits(text: Column, at_most: int = 18) -> Column:
    """Parse one to ``at_most`` ASCII digits as a 64-bit integer."""
    return F.when(text.rlike(rf"\A[0-9]{{1,{at_most}}}\z"), text.cast("bigint"))


def four_digit_year(text: Column) -> Column:
    """Parse exactly four ASCII digits as a year."""
    return F.when(text.rlike(r"\A[0-9]{4}\z"), text.cast("int"))


def floor_to_decade(year: Column) -> Column:
    """Round a year down to a multiple of ten."""
    return (F.floor(year / 10) * 10).cast("int")


def parse_decimal(text: Column) -> Column:
    """Parse digits with an optional fractional part as a double."""
    return F.when(text.rlike(rf"\A{_DECIMAL}\z"), text.cast("double"))


def dollars(text: Column) -> Column:
    """Parse whole dollars from text such as ``$1,200``. Minus signs are dropped; amounts with cents become null."""
    return parse_digits(F.translate(text, "$,-", ""))


def mark_score(mark: Column) -> Column:
    """Normalise a rating such as ``81%`` or ``7.3/10`` to a 100-point scale; letter grades become null."""
    points, max_points = (
        F.substring_index(mark, "/", side).cast("double") for side in (1, -1)
    )
    percent = F.substring_index(mark, "%", 1).cast("double")
    return F.when(mark.rlike(rf"\A{_DECIMAL}%\z"), percent).when(
        mark.rlike(rf"\A{_DECIMAL}/{_DECIMAL}\z"),
        F.try_divide(points * 100, max_points),
    )
