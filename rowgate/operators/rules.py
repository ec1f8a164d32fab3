"""Row verdicts from ordered rules."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """``condition`` true gives ``verdict``; NULL counts as false and falls through."""

    reason: str
    condition: Column
    verdict: str


def _first_match(rules: Sequence[Rule], pick, default: str) -> Column:
    expr = None
    for rule in rules:
        expr = F.when(rule.condition, pick(rule)) if expr is None else expr.when(rule.condition, pick(rule))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def verdict(rules: Sequence[Rule], default: str = "VALID") -> Column:
    """Verdict of the first rule that holds, else ``default``: one CASE WHEN."""
    return _first_match(rules, lambda r: r.verdict, default)


def reason(rules: Sequence[Rule], default: str = "none") -> Column:
    """Name of the first rule that holds, else ``default``."""
    return _first_match(rules, lambda r: r.reason, default)


def classify(df: DataFrame, rules: Sequence[Rule], default: str = "VALID", status_col: str = "dq_status") -> DataFrame:
    """Add the verdict column; one row out per row in."""
    return df.withColumn(status_col, verdict(rules, default))


def with_reason(df: DataFrame, rules: Sequence[Rule], default: str = "none", reason_col: str = "reason") -> DataFrame:
    """Add the name of the first rule that holds."""
    return df.withColumn(reason_col, reason(rules, default))


def rejected_rows(classified: DataFrame, status_col: str = "dq_status") -> DataFrame:
    """Rows whose verdict is REJECTED."""
    return classified.filter(F.col(status_col) == "REJECTED")


def accepted_rows(classified: DataFrame, status_col: str = "dq_status") -> DataFrame:
    """Rows whose verdict is VALID or FLAGGED."""
    return classified.filter(F.col(status_col).isin("VALID", "FLAGGED"))


def valid_rows(df: DataFrame, status_col: str = "dq_status") -> DataFrame:
    """Rows every mart trusts. On a Parquet scan the filter is pushed into the reader."""
    return df.filter(F.col(status_col) == "VALID")
