"""Control how often Spark evaluates an expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive ``withColumn`` expression so it is evaluated once per row, regardless of downstream filters.

    Predicate pushdown through a projection inlines the expression wherever the filter references the column.
    Spark cannot push such a filter below a generator, so this explodes a single-element array.
    """
    return F.explode(F.array(expr))
