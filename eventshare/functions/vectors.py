"""Vector arithmetic on arrays, maps and grouped rows."""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def _dot_product_sql(a: str, b: str) -> str:
    return (
        f"aggregate(zip_with({a}, {b}, (x, y) -> x * y), 0D, (total, x) -> total + x)"
    )


def cosine_similarity(a: str, b: str) -> Column:
    """Compute the cosine similarity of two arrays; null if either is empty, zero or has a null."""
    return F.expr(
        f"try_divide({_dot_product_sql(a, b)}, sqrt({_dot_product_sql(a, a)}) * sqrt({_dot_product_sql(b, b)}))"
    )


def cosine_similarity_agg(a: str, b: str, dimensions: Column | int) -> Column:
    """Compute cosine similarity as an aggregate over a group with one row per vector component.

    Return null if either vector is zero or does not have ``dimensions`` non-null components.
    """
    cosine = F.expr(
        f"try_divide(sum({a} * {b}), sqrt(sum({a} * {a})) * sqrt(sum({b} * {b})))"
    )
    return F.when(F.expr(f"count({a}, {b})") == dimensions, cosine)


def merge_maps(
    a: Column | str, b: Column | str, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Merge two maps, summing values for shared keys. Pass ``F.concat`` to concatenate arrays."""
    return F.map_zip_with(a, b, lambda _, x, y: F.coalesce(combine(x, y), x, y))
