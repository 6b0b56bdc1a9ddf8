"""Control where an expensive expression is evaluated in the query plan."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Evaluate ``expr`` once per row at this point in the query plan.

    Spark inlines a column's definition into every filter on it and pushes those filters down, even
    past an aggregation, so a date parsed per group would be parsed per event instead. Wrapping the
    expression in a generator blocks this predicate pushdown.
    """
    return F.explode(F.array(expr))
