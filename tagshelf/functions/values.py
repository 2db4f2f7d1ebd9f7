"""Parsers for app store and manually entered text values, plus null-safe ratios and sums."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_LEADING_DIGITS_PATTERN = r"^\s*([0-9]*)"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_US_DATE_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"


def parse_lower_bound(text: Column | str) -> Column:
    """Parse the lower bound of a download range: 1000 for ``1,000 - 5,000`` and 10000 for ``10,000+``.

    Returns 0 for text with no leading digits, and null for null input or bigint overflow.
    """
    digits = F.regexp_extract(F.replace(text, F.lit(",")), _LEADING_DIGITS_PATTERN, 1)
    return F.concat(F.lit("0"), digits).try_cast("bigint")


def round_rating(rating: Column) -> Column:
    """Round a decimal rating half up to one decimal place; return null if it has more than two integer digits."""
    return rating.try_cast("decimal(3,1)")


def parse_date(text: Column) -> Column:
    """Parse a date formatted exactly as ``2014-07-10`` or ``7/10/2014``; other text and invalid dates return null."""
    year_first = F.when(text.rlike(_ISO_DATE_PATTERN), text).when(
        text.rlike(_US_DATE_PATTERN),
        F.regexp_replace(text, _US_DATE_PATTERN, "$3-$1-$2"),
    )
    return year_first.try_cast("date")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning null unless the denominator is positive. Reversals can make a count negative."""
    return F.try_divide(numerator, F.greatest(denominator, F.lit(0)))


def total(expression: str, name: str | None = None) -> Column:
    """Sum a column or SQL expression, returning 0 if there are no non-null values."""
    return F.expr(f"coalesce(sum({expression}), 0) AS {name or expression}")


def exact_sum_sql(expression: str) -> str:
    """Return SQL that sums doubles as decimals, so that the result does not depend on row order."""
    return f"double(sum(CAST({expression} AS decimal(28, 15))))"
