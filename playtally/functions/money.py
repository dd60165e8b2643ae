"""Currency conversions. Amounts are summed as integer cents and divided once, so totals do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, rint, try_multiply

CENTS_PER_EURO = 100.0


def cents_to_euros(amount_in_cents: Column | str) -> Column:
    """Convert cents to euros, treating null as 0."""
    return coalesce(amount_in_cents, lit(0)) / CENTS_PER_EURO


def cents(amount_in_euros: Column | str) -> Column:
    """Convert euros to integer cents, rounding half to even: 19.99 gives 1999 and 1.125 gives 112."""
    return rint(try_multiply(amount_in_euros, lit(CENTS_PER_EURO))).try_cast("bigint")
