"""Scalar column expressions used across the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word separators: space, tab, line feed, carriage return and form feed. Vertical tab and
# no-break space are not separators and stay inside tokens.
SEPARATOR_PATTERN = "[ \\t\\n\\r\\f]+"

# Initial letters of the counted words, in bucket order (m -> 0 ... q -> 4).
DEFAULT_INITIALS = "mnopq"

# Rating-class cuts: Bad below 2.2, Average below 3.2, Good from 3.2 (half-open intervals).
DEFAULT_CUTS = (2.2, 3.2)
DEFAULT_LABELS = ("Bad", "Average", "Good")


def tokens(col: Column | str) -> Column:
    """Split text at runs of separators and drop empty tokens (from leading/trailing blanks)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.filter(F.split(c, SEPARATOR_PATTERN), lambda t: t != F.lit(""))


def _first_char(word: Column) -> Column:
    return F.substring(word, 1, 1)


def qualifies_initial(word: Column | str, initials: str = DEFAULT_INITIALS) -> Column:
    """True when the word's first character is one of ``initials`` in either case."""
    w = F.col(word) if isinstance(word, str) else word
    letters = sorted(set(initials.lower()) | set(initials.upper()))
    return _first_char(w).isin(letters)


def initial_bucket(word: Column | str, initials: str = DEFAULT_INITIALS) -> Column:
    """Bucket number of the case-folded first letter: its index in ``initials``.

    Any other first character falls into the last bucket."""
    w = F.col(word) if isinstance(word, str) else word
    first = F.lower(_first_char(w))
    expr = F.lit(len(initials) - 1)
    for idx in reversed(range(len(initials) - 1)):
        expr = F.when(first == initials[idx], F.lit(idx)).otherwise(expr)
    return expr.cast("int")


def utf16_length(col: Column | str) -> Column:
    """Length in UTF-16 code units: a character outside the Basic Multilingual Plane counts 2."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.octet_length(F.encode(c, "UTF-16BE")) / 2).cast("int")


def rating_class(
    col: Column | str,
    cuts: Sequence[float] = DEFAULT_CUTS,
    labels: Sequence[str] = DEFAULT_LABELS,
) -> Column:
    """Label by half-open intervals: labels[i] for cuts[i-1] <= v < cuts[i]; null stays null."""
    if len(labels) != len(cuts) + 1:
        raise ValueError("need exactly one more label than cuts")
    c = F.col(col) if isinstance(col, str) else col
    expr = F.when(c.isNull(), F.lit(None).cast("string"))
    for cut, label in zip(cuts, labels):
        expr = expr.when(c < F.lit(float(cut)), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def quadrant(n_col: Column | str, avg_col: Column | str, min_count: float, min_avg: float) -> Column:
    """1 = many and high, 2 = many and low, 3 = few and high, 4 = few and low.

    Reaching a threshold counts as many / high."""
    n = F.col(n_col) if isinstance(n_col, str) else n_col
    a = F.col(avg_col) if isinstance(avg_col, str) else avg_col
    many = n >= F.lit(min_count)
    high = a >= F.lit(float(min_avg))
    return (
        F.when(many & high, 1).when(many, 2).when(high, 3).otherwise(4).cast("int")
    )


def squared_distance(xs: Sequence[Column], ys: Sequence[Column]) -> Column:
    """Sum of squared coordinate differences of two equal-length column vectors."""
    terms = [(a - b) * (a - b) for a, b in zip(xs, ys, strict=True)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total
