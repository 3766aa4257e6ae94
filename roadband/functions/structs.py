"""Expand struct expressions into columns."""

from pyspark.sql import Column
from pyspark.sql.functions import array, inline


def expand_struct_once(struct: Column) -> Column:
    """Expand a struct into columns, evaluating it only once per row.

    Spark inlines a projected expression into every downstream filter that uses it, so a parser would run once per
    predicate. These filters cannot be pushed below a generator, and a single-element generator preserves the row count.
    """
    return inline(array(struct))
