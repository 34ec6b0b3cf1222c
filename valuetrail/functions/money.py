"""Money expressions: rounding to cents and order-independent sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sums run in fixed point with six decimal places.  Floating-point addition
# depends on the order rows meet, which changes with partitioning; fixed point
# gives the same total on any cluster layout and any micro-batch split.  38
# digits leave 32 before the point, far above any plausible revenue total.
SUM_TYPE = "decimal(38,6)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_to_cents(c: Column | str) -> Column:
    """Round a double to two places, half to even on the exact binary value.

    ``2.675`` is stored just below the half, so it gives 2.67; ``0.125`` is an
    exact tie and gives 0.12.  ``round`` and ``bround`` round the decimal
    rendering instead and disagree on many converted amounts;
    ``format_number`` with a pattern uses the exact binary value.  Infinity
    renders as a symbol that does not parse back, so it passes through.
    """
    c = _col(c)
    text = F.call_function("format_number", c, F.lit("0.00"))
    return F.coalesce(text.try_cast("double"), c)


# Values at or beyond this magnitude (and NaN or infinity) do not fit the
# fixed-point type; they are summed as doubles instead, so a single extreme
# value can neither fail the query nor vanish from the total.
FIXED_LIMIT = 1e31


def _in_fixed_range(c: Column) -> Column:
    return F.abs(c) < F.lit(FIXED_LIMIT)


def fixed_sum(c: Column | str) -> Column:
    """Fixed-point sum of the in-range values (see FIXED_LIMIT); never fails.

    Kept as a decimal so partial sums can be summed again exactly; pair it
    with :func:`overflow_sum` and combine both with :func:`combine_sums`.
    """
    c = _col(c)
    return F.sum(F.when(_in_fixed_range(c), c).cast(SUM_TYPE))


def overflow_sum(c: Column | str) -> Column:
    """Double sum of what the fixed-point type cannot hold.

    That is every value out of its range, and of the others the part beyond
    the sixth decimal, so that the smallest amounts count too.
    """
    c = _col(c)
    kept = F.when(_in_fixed_range(c), c).cast(SUM_TYPE).cast("double")
    return F.sum(F.when(_in_fixed_range(c), c - kept).otherwise(c))


def combine_sums(fixed: Column | str, overflow: Column | str, zero_when_null: bool = False) -> Column:
    """The total of a fixed-point part and a double part, as a double."""
    f, o = _col(fixed).cast("double"), _col(overflow)
    total = F.coalesce(f + o, f, o)
    return F.coalesce(total, F.lit(0.0)) if zero_when_null else total


def exact_sum(c: Column | str) -> Column:
    """Sum as fixed point (see SUM_TYPE) and return a double; NULLs skipped."""
    return combine_sums(fixed_sum(c), overflow_sum(c))


def exact_sum_or_zero(c: Column | str) -> Column:
    """:func:`exact_sum`, but 0 when there is nothing to add."""
    return combine_sums(fixed_sum(c), overflow_sum(c), zero_when_null=True)
