"""Null-safe flag and label expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions import ColumnOrName, as_column


def holds(condition: ColumnOrName) -> Column:
    """Evaluate a condition, treating null as false."""
    return as_column(condition).eqNullSafe(True)


def first_matching_label(
    conditions: Mapping[object, Column], otherwise: object = None
) -> Column:
    """Return the first label whose condition is true, or ``otherwise`` if none matches."""
    (label, condition), *rest = conditions.items()
    case_expr = F.when(condition, label)
    for label, condition in rest:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def map_to_label(
    value: ColumnOrName, labels: Mapping[object, object], otherwise: object = None
) -> Column:
    """Map a value to its label, returning ``otherwise`` for null and unmapped values."""
    conditions = {
        label: as_column(value).isin([key for key in labels if labels[key] == label])
        for label in dict.fromkeys(labels.values())
    }
    return first_matching_label(conditions, otherwise)
