"""Generic helpers for combining Column expressions."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_remove, col, ifnull, lit, stack, when

ColumnOrName = Column | str


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in `select` or `agg`."""
    return [column.alias(name) for name, column in columns.items()]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(or_, conditions)


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return condition.eqNullSafe(True)


def sum_where(condition: Column, column_name: str) -> Column:
    """Sum a column over the rows that match the condition, returning 0 if none match."""
    return ifnull(F.sum(when(condition, col(column_name))), lit(0))


def labels_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, preserving their order."""
    label_columns = [
        when(condition, label).otherwise("") for label, condition in conditions.items()
    ]
    return array_remove(array(label_columns), "")


def explode_variants(*variants: Mapping[str, object]) -> Column:
    """Explode each row into one row per variant, a mapping of names to Columns or literals.

    Columns omitted from a variant are null in its row.
    """
    column_names = list(dict.fromkeys(name for variant in variants for name in variant))
    values = (lit(variant.get(name)) for variant in variants for name in column_names)
    return stack(lit(len(variants)), *values).alias(*column_names)
