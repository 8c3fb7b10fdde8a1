"""Data-quality suites.

Schema checks read `df.schema` and scan nothing; row checks of a suite compile
into one grouped aggregate, so a whole suite costs one pass over the data.  A
check whose column is missing reports a failure instead of raising.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, NumericType

from cobbler.functions.extra import extra_is_valid
from cobbler.functions.gender import is_list_literal
from cobbler.tables import PRODUCT_COLUMNS

PRICE_COLUMNS = ["price_sale", "price_original"]


def missing_columns(df: DataFrame, required: list[str]) -> list[str]:
    return [c for c in required if c not in df.columns]


def is_numeric(df: DataFrame, column: str) -> bool:
    return column in df.columns and isinstance(df.schema[column].dataType, NumericType)


def is_missing_value(df: DataFrame, column: str) -> Column:
    """Null, or NaN for floating columns."""
    c = F.col(column)
    if isinstance(df.schema[column].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


@dataclass(frozen=True)
class Check:
    """A check yields either a constant violation count (schema) or a row predicate."""
    name: str
    constant: int | None = None
    violating: Column | None = None
    distinct_key: list[str] | None = None


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def _gender_check(df: DataFrame, name: str) -> Check:
    if "gender" not in df.columns:
        return Check(name, constant=1)
    if isinstance(df.schema["gender"].dataType, ArrayType):
        return Check(name, violating=F.col("gender").isNull())
    return Check(name, violating=~is_list_literal(F.col("gender")))


def _extra_check(df: DataFrame, name: str, rule: str) -> Check:
    if "extra" not in df.columns:
        return Check(name, constant=1)
    e = F.col("extra").cast("string")
    return Check(name, violating=e.isNotNull() & ~extra_is_valid(e, F.lit(rule)))


def _price_check(df: DataFrame, name: str, nulls: bool, negatives: bool) -> Check:
    if not all(is_numeric(df, c) for c in PRICE_COLUMNS):
        # Each missing or non-numeric price column counts once.
        return Check(name, constant=sum(1 for c in PRICE_COLUMNS if not is_numeric(df, c)))
    cond = F.lit(False)
    for c in PRICE_COLUMNS:
        if nulls:
            cond = cond | is_missing_value(df, c)
        if negatives:
            cond = cond | (F.col(c) < 0)
    return Check(name, violating=cond)


def suite_checks(df: DataFrame, suite: str) -> list[Check]:
    """The checks of a store's suite, bound to this table's schema."""
    if suite == "hoka":
        return [
            Check("required_columns", constant=len(missing_columns(df, PRODUCT_COLUMNS))),
            Check("prices_numeric", constant=sum(1 for c in PRICE_COLUMNS if not is_numeric(df, c))),
            Check("no_missing_ids", violating=F.col("id").isNull()) if "id" in df.columns
            else Check("no_missing_ids", constant=1),
            _gender_check(df, "gender_is_list"),
            _extra_check(df, "extra_valid_json", "hoka"),
        ]
    if suite == "nike":
        return [
            Check("required_columns", constant=len(missing_columns(df, PRODUCT_COLUMNS))),
            _price_check(df, "prices_ok", nulls=True, negatives=True),
            _gender_check(df, "gender_is_list"),
            _extra_check(df, "extra_valid", "nike"),
        ]
    if suite == "worldbalance":
        return [
            _price_check(df, "price_nulls", nulls=True, negatives=False),
            _price_check(df, "price_non_negative", nulls=False, negatives=True),
            _gender_check(df, "gender_list"),
            Check("subtitle_and_extra", constant=len(missing_columns(df, ["subTitle", "extra"]))),
            _extra_check(df, "extra_valid_json", "worldbalance"),
            Check("duplicate_ids", distinct_key=["id"]) if "id" in df.columns
            else Check("duplicate_ids", constant=1),
        ]
    raise ValueError(f"unknown suite: {suite}")


def suite_report(df: DataFrame, suite: str, unit: str = "source_file") -> DataFrame:
    """One row per unit and check: (unit, suite, check, passed, violations, rows)."""
    checks = suite_checks(df, suite)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, ch in enumerate(checks):
        if ch.violating is not None:
            aggs.append(_count_if(ch.violating).alias(f"_v{i}"))
        elif ch.distinct_key is not None:
            aggs.append((F.count(F.lit(1)) - F.count_distinct(F.struct(*ch.distinct_key))).alias(f"_v{i}"))
    per_unit = df.groupBy(unit).agg(*aggs)
    entries = []
    for i, ch in enumerate(checks):
        v = F.lit(ch.constant).cast("bigint") if ch.constant is not None else F.col(f"_v{i}").cast("bigint")
        entries.append(F.struct(F.lit(ch.name).alias("check"), v.alias("violations")))
    out = per_unit.select(unit, F.col("_rows").alias("rows"), F.inline(F.array(*entries)))
    return out.select(unit, F.lit(suite).alias("suite"), "check", (F.col("violations") == 0).alias("passed"),
                      "violations", "rows")


def emptied_report(units: DataFrame, df: DataFrame, suite: str, unit: str = "source_file") -> DataFrame:
    """The report of units of which cleaning left no row: they pass every check."""
    names = F.array(*[F.lit(ch.name) for ch in suite_checks(df, suite)])
    return units.select(unit).distinct().join(df.select(unit).distinct(), unit, "left_anti").select(
        unit, F.lit(suite).alias("suite"), F.explode(names).alias("check"), F.lit(True).alias("passed"),
        F.lit(0).cast("bigint").alias("violations"), F.lit(0).cast("bigint").alias("rows"))


def gate(report: DataFrame, unit: str = "source_file") -> DataFrame:
    """Per unit: passed when every check passed, and the failed check names ascending."""
    return report.groupBy(unit).agg(
        F.bool_and("passed").alias("passed"),
        F.array_sort(F.collect_list(F.when(~F.col("passed"), F.col("check")))).alias("failed_checks"),
    )


class QualityGateError(RuntimeError):
    """Raised when a gated unit fails its suite; carries every failure."""

    def __init__(self, failures: list[tuple[str, list[str]]]):
        self.failures = failures
        text = "; ".join(f"{u}: {', '.join(c)}" for u, c in failures)
        super().__init__(f"{len(failures)} unit(s) failed quality checks: {text}")


def enforce(gated: DataFrame, unit: str = "source_file") -> None:
    """Stop the job if any unit failed; only the failing rows reach the driver."""
    failures = gated.where(~F.col("passed")).select(unit, "failed_checks").collect()
    if failures:
        raise QualityGateError([(r[unit], list(r["failed_checks"])) for r in failures])
