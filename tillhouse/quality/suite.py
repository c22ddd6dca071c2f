"""Run data quality checks in a batch, with one scan per model and one shared aggregation."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from tillhouse.functions import alias_columns
from tillhouse.functions.labels import first_matching_label
from tillhouse.functions.numbers import null_to_zero
from tillhouse.operators.joins import union_all
from tillhouse.quality.checks import (
    Check,
    Evidence,
    ModelProvider,
    NotNull,
    Relationship,
)
from tillhouse.sources.constants import create_literal_df

# Sentinel index shared by a model's row-level checks (such as not-null), which need no value column.
_ROW_CHECKS_INDEX = -1


class QualityError(Exception):
    """Raised when required checks fail. ``failures`` maps each failed check to its failure details."""

    def __init__(self, failures: Mapping[object, object]) -> None:
        super().__init__(
            "\n".join(f"{check}: {detail}" for check, detail in failures.items())
        )
        self.failures = failures


def run_checks(models: ModelProvider, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with its ``failures`` count and pass/fail ``status``."""
    totals = _aggregate_failures(models, checks)
    status = first_matching_label({"fail": F.col("failures") > 0}, "pass")
    return (
        _build_check_metadata(totals, checks)
        .join(totals, "check", "left")
        .select(
            "check_name",
            "model",
            "column_name",
            *alias_columns(failures=null_to_zero("failures"), status=status),
        )
    )


def count_failures(models: ModelProvider, checks: Sequence[Check]) -> dict[Check, int]:
    """Return the failure count for each failing check, in input order."""
    return {
        checks[index]: failures
        for index, failures in sorted(_aggregate_failures(models, checks).collect())
    }


def assert_checks_pass(models: ModelProvider, checks: Sequence[Check]) -> None:
    """Raise ``QualityError`` listing all failed checks, if there are any."""
    if failures := count_failures(models, checks):
        raise QualityError(failures)


def find_failing_values(models: ModelProvider, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check and failing value, with the value as a string and its row count."""
    results = _evaluate_checks(models, checks)
    labeled_results = results.join(_build_check_metadata(results, checks), "check")
    return labeled_results.select(
        "model", "column_name", F.col("value").alias("bad_value"), "occurrences"
    )


def count_nulls(models: ModelProvider, checks: Sequence[NotNull]) -> DataFrame:
    """Return one row per check with the model's row count and the column's null count."""
    metrics_by_model = defaultdict(list)
    for check in checks:
        counts = alias_columns(
            total_rows=F.count("*"), null_rows=F.count_if(F.isnull(check.column))
        )
        metrics_by_model[check.model].append(
            F.struct(*_check_label_columns(check), *counts)
        )
    return union_all(
        models[model].agg(F.array(*columns).alias("report")).select(F.inline("report"))
        for model, columns in metrics_by_model.items()
    )


def find_orphan_rows(
    models: ModelProvider, checks: Sequence[Relationship]
) -> DataFrame:
    """Return each check's orphan rows, with the row ID and the unmatched foreign key."""
    return union_all(
        check.violations(models).select(
            *_check_label_columns(check),
            *alias_columns(row_id=check.row_id, missing_id=check.column),
        )
        for check in checks
    )


def _check_label_columns(check: Check) -> list[Column]:
    return alias_columns(model=F.lit(check.model), column_name=F.lit(check.column))


def _build_check_metadata(results: DataFrame, checks: Sequence[Check]) -> DataFrame:
    rows = [
        (index, check.name, check.model, check.column)
        for index, check in enumerate(checks)
    ]
    schema = "check int, check_name string, model string, column_name string"
    return create_literal_df(results.sparkSession, rows, schema)


def _aggregate_failures(models: ModelProvider, checks: Sequence[Check]) -> DataFrame:
    return (
        _evaluate_checks(models, checks)
        .groupBy("check")
        .agg(F.sum("failures").alias("failures"))
    )


def _evaluate_checks(models: ModelProvider, checks: Sequence[Check]) -> DataFrame:
    """Return ``occurrences`` and ``failures`` for each ``check`` index and failing ``value``.

    Row-level checks share one entry per input row, listing any that the row fails. This avoids
    emitting a copy of the row for each of those checks.
    """
    entries_by_model = defaultdict(list)
    row_failures_by_model = defaultdict(list)
    indexes_by_type = defaultdict(list)
    for index, check in enumerate(checks):
        indexes_by_type[type(check)].append(index)
        for evidence in check.evidence():
            if evidence.value:
                entries_by_model[evidence.model].append(
                    _build_evidence_entry(
                        index, evidence, models[evidence.model].schema
                    )
                )
            else:
                row_failures_by_model[evidence.model].append(
                    F.when(evidence.condition, str(index))
                )
    for model, indexes in row_failures_by_model.items():
        failed_indexes = F.concat_ws(",", *indexes)
        fields = alias_columns(
            check=F.lit(_ROW_CHECKS_INDEX),
            number=F.lit(None).cast("bigint"),
            text=failed_indexes,
            clears=F.lit(False),
        )
        entries_by_model[model].append(F.struct(*fields))

    all_entries = union_all(
        models[model].select(F.inline(F.array(*entries)))
        for model, entries in entries_by_model.items()
    )
    is_row_level = F.col("check") == _ROW_CHECKS_INDEX
    check_index = F.explode(
        F.when(is_row_level, F.split("text", ",").cast("array<int>")).otherwise(
            F.array("check")
        )
    )
    value_counts = (
        all_entries.filter(~is_row_level | (F.col("text") != ""))
        .groupBy("check", "number", "text")
        .agg(*alias_columns(occurrences=F.count("*"), cleared=F.bool_or("clears")))
        .withColumn("check", check_index)
    )
    failures = (
        F.when(
            F.col("check").isin(indexes),
            check_type.failures(F.col("occurrences"), F.col("cleared")),
        )
        for check_type, indexes in indexes_by_type.items()
    )
    result_columns = {
        "value": F.coalesce(F.col("number").cast("string"), "text"),
        "failures": F.coalesce(*failures),
    }
    return value_counts.withColumns(result_columns).filter(F.col("failures") > 0)


def _build_evidence_entry(index: int, evidence: Evidence, schema: StructType) -> Column:
    """Build a row's evidence struct, or null if the row doesn't match the condition.

    Integers stay numeric because they are cheaper to group by than strings.
    """
    number_sql = "CAST(NULL AS bigint)"
    text_sql = "CAST(NULL AS string)"
    if isinstance(schema[evidence.value].dataType, IntegralType):
        number_sql = f"CAST(`{evidence.value}` AS bigint)"
    else:
        text_sql = f"CAST(`{evidence.value}` AS string)"
    fields = f"{index} AS `check`, {number_sql} AS number, {text_sql} AS text, {evidence.clears} AS clears"
    return F.when(evidence.condition, F.expr(f"struct({fields})"))
