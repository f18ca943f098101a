"""Column expressions shared by the jobs. All are built-in Spark expressions, so they run
inside whole-stage code generation."""

from tessera.functions.scalar import (
    initial_bucket,
    qualifies_initial,
    quadrant,
    rating_class,
    squared_distance,
    tokens,
    utf16_length,
)

__all__ = [
    "initial_bucket",
    "qualifies_initial",
    "quadrant",
    "rating_class",
    "squared_distance",
    "tokens",
    "utf16_length",
]
