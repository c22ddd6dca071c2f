"""Data quality check types that can be declared on a model.

Checks don't run their own queries. Each one declares the rows and values it needs (``evidence``)
and how to count ``failures`` for each distinct value, so any number of checks can share one scan
per model.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join


class ModelProvider(Protocol):
    """A lookup from model name to DataFrame, such as a dict or ``Models``."""

    def __getitem__(self, name: str) -> DataFrame: ...


class Evidence(NamedTuple):
    """A check's input: the rows of ``model`` matching ``condition``, with an optional ``value`` column.

    If ``clears`` is set, matching rows mark their value as valid, as a parent row does for a foreign key.
    """

    model: str
    condition: Column
    value: str | None = None
    clears: bool = False


class Check(ABC):
    """Base class for data quality checks on a model."""

    name: str
    model: str
    column: str

    def __str__(self) -> str:
        return ".".join(filter(None, (self.name, self.model, self.column)))

    @abstractmethod
    def evidence(self) -> list[Evidence]:
        """Return the inputs needed to evaluate the check."""

    @staticmethod
    def failures(occurrences: Column, is_valid: Column) -> Column:
        """Return the failure count for one distinct evidence value. Defaults to one per invalid row."""
        return F.when(is_valid, 0).otherwise(occurrences)

    def violations(self, models: ModelProvider) -> DataFrame:
        """Return the rows that violate the check."""
        return models[self.model].filter(self.evidence()[0].condition)


@dataclass(frozen=True)
class NotNull(Check):
    """Check that a column has no nulls. Each null counts as one failure."""

    name = "dq_not_null"
    model: str
    column: str

    def evidence(self) -> list[Evidence]:
        return [Evidence(self.model, F.isnull(self.column))]


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Check that all non-null values are in ``values``. Each distinct invalid value counts as one failure."""

    name = "dq_accepted_values"
    model: str
    column: str
    values: Sequence[str | int]

    def evidence(self) -> list[Evidence]:
        return [
            Evidence(self.model, ~F.col(self.column).isin(*self.values), self.column)
        ]

    @staticmethod
    def failures(occurrences: Column, is_valid: Column) -> Column:
        return F.lit(1)


class _UniquenessCheck(Check):
    """Base class for uniqueness checks. Each duplicated evidence value counts as one failure."""

    @staticmethod
    def failures(occurrences: Column, is_valid: Column) -> Column:
        return (occurrences > 1).cast("int")

    def violations(self, models: ModelProvider) -> DataFrame:
        candidates = (
            super()
            .violations(models)
            .withColumn("_value", F.struct(self.evidence()[0].value))
        )
        duplicate_values = (
            candidates.groupBy("_value").count().filter(F.col("count") > 1)
        )
        return lookup_join(
            candidates, duplicate_values, "_value", how="left_semi"
        ).drop("_value")


@dataclass(frozen=True)
class Unique(_UniquenessCheck):
    """Check that a column's values are unique, ignoring nulls."""

    name = "dq_unique"
    model: str
    column: str

    def evidence(self) -> list[Evidence]:
        return [Evidence(self.model, F.isnotnull(self.column), self.column)]


@dataclass(frozen=True)
class AtMostOne(_UniquenessCheck):
    """Check that at most one row matches the SQL predicate ``where`` for each ``per`` value, including null."""

    column = ""
    name: str
    model: str
    where: str
    per: str

    def evidence(self) -> list[Evidence]:
        return [Evidence(self.model, F.expr(self.where), self.per)]


@dataclass(frozen=True)
class Relationship(Check):
    """Check referential integrity. Each orphan row counts as one failure.

    Every non-null foreign key must exist in the parent column of the same name and type.
    """

    name = "dq_relationships"
    model: str
    column: str
    parent: str
    row_id: str

    def evidence(self) -> list[Evidence]:
        has_key = F.isnotnull(self.column)
        return [
            Evidence(self.model, has_key, self.column),
            Evidence(self.parent, has_key, self.column, clears=True),
        ]

    def violations(self, models: ModelProvider) -> DataFrame:
        parent_keys = models[self.parent].select(self.column).distinct()
        return lookup_join(
            super().violations(models), parent_keys, self.column, how="left_anti"
        )


@dataclass(frozen=True)
class Rule(Check):
    """Check that no row matches the SQL predicate ``forbids``. Violations report the columns in ``shows``."""

    column = ""
    name: str
    model: str
    forbids: str
    shows: Sequence[str]

    def evidence(self) -> list[Evidence]:
        return [Evidence(self.model, F.expr(self.forbids))]

    def violations(self, models: ModelProvider) -> DataFrame:
        return super().violations(models).selectExpr(*self.shows)
