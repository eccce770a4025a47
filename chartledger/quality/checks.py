"""Data quality checks on models, evaluated per chart so that one chart's failures never affect another.

Models that only filter or project another model are checked against that source model. All row-level checks on a
table then share one scan, and all uniqueness checks share a second scan with a single shuffle.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from chartledger.functions.columns import expr_map, aggregate_each, aliased_exprs
from chartledger.functions.folding import (
    COPIES,
    ensure_copies_column,
    weighted_count_sql,
)
from chartledger.keys import CHART_KEY, SNAPSHOT_KEY
from chartledger.operators.sizing import repartition_by_key
from chartledger.sources.schemas import Schema

CHECK_KEY = ("model", "column_name", "rule")

FAILURES_SCHEMA: Schema = {
    **dict.fromkeys(CHART_KEY, "string"),
    "feed_updated_at": "timestamp_ntz",
    **dict.fromkeys(CHECK_KEY, "string"),
    "shared_key": "string",
    "failures": "bigint",
}

Models = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Expectations:
    """Column constraints for one model. Nulls only violate ``not_null``.

    ``unique_keys`` must be unique across all charts. Each is a ``composite_key`` of the given columns, which
    include the chart key. For a derived model, ``rows_of`` names the source model, ``where`` is the filter
    predicate, and ``renamed`` maps its column names to the source's.
    """

    model: str
    not_null: Sequence[str] = ()
    unique_keys: Mapping[str, Sequence[str]] = field(default_factory=dict)
    unique_in_chart: Sequence[str] = ()
    accepted_values: Mapping[str, Sequence[str]] = field(default_factory=dict)
    rows_of: str | None = None
    where: str = "true"
    renamed: Mapping[str, str] = field(default_factory=dict)

    @property
    def unique(self) -> tuple[str, ...]:
        """The columns with a global or per-chart uniqueness check."""
        return (*self.unique_keys, *self.unique_in_chart)

    def checks(self) -> list[tuple[str, str, str]]:
        """Return a ``(model, column, rule)`` tuple for each check."""
        rules = {
            "not_null": self.not_null,
            "unique": self.unique,
            "accepted_values": self.accepted_values,
        }
        return [
            (self.model, column, rule)
            for rule, columns in rules.items()
            for column in columns
        ]

    def source_of(self, column: str) -> str:
        """Return the column's name in the source model that the checks run against."""
        return self.renamed.get(column, column)

    def row_faults(self) -> dict[tuple[str, str, str], str]:
        """Map each row-level check to a SQL predicate that matches failing rows."""
        conditions = [(name, "not_null", "IS NULL") for name in self.not_null]
        for name, allowed in self.accepted_values.items():
            conditions.append(
                (name, "accepted_values", f"NOT IN ({', '.join(map(repr, allowed))})")
            )
        return {
            (
                self.model,
                name,
                rule,
            ): f"({self.where} AND {self.source_of(name)} {condition})"
            for name, rule, condition in conditions
        }


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _stack_sql(rows: Sequence[Sequence[str]], *columns: str) -> str:
    return f"stack({len(rows)}, {', '.join(value for row in rows for value in row)}) AS ({', '.join(columns)})"


def _group_by_table(
    models: Models, suite: Iterable[Expectations]
) -> Iterator[tuple[DataFrame, list[Expectations]]]:
    specs_by_table: dict[str, list[Expectations]] = {}
    for spec in suite:
        if spec.model in models:
            specs_by_table.setdefault(spec.rows_of or spec.model, []).append(spec)
    return (
        (ensure_copies_column(models[name]), specs)
        for name, specs in specs_by_table.items()
    )


def _row_failures(df: DataFrame, specs: Sequence[Expectations]) -> DataFrame:
    predicates = {
        check: predicate
        for spec in specs
        for check, predicate in spec.row_faults().items()
    }
    stack_expr = _stack_sql(
        [(*map(repr, check), predicate) for check, predicate in predicates.items()],
        *CHECK_KEY,
        "is_faulty",
    )
    violations = (
        df.where(" OR ".join(predicates.values()))
        .selectExpr(*SNAPSHOT_KEY, COPIES, stack_expr)
        .where("is_faulty")
    )
    return violations.selectExpr(
        *SNAPSHOT_KEY, *CHECK_KEY, "string(NULL) AS shared_key", f"{COPIES} AS failures"
    )


def _candidate_duplicate_keys(
    df: DataFrame, specs: Sequence[Expectations]
) -> DataFrame:
    """Return the keys that are duplicated within a chart or ``may_be_shared`` across charts, with their ``row_count``.

    A composite key can only collide across charts if one of its components contains the separator.
    """
    checks = [
        (index, spec, column)
        for index, spec in enumerate(specs)
        for column in spec.unique
    ]
    key_exprs = {}
    for _, spec, column in checks:
        is_checked = " OR ".join(
            other.where for other in specs if column in other.unique
        )
        key_exprs[column] = (
            repr(column),
            f"IF({is_checked}, string({spec.source_of(column)}), NULL)",
        )
    key_values = df.selectExpr(
        "*", _stack_sql(list(key_exprs.values()), "column_name", "key_value")
    ).dropna(subset="key_value")
    count_exprs = {
        f"rows_{index}": weighted_count_sql(spec.where)
        for index, spec in enumerate(specs)
    }
    # Nearly all values are distinct, so partial aggregation before the shuffle would only waste task memory.
    group_key = [*CHART_KEY, "column_name", "key_value"]
    key_counts = (
        repartition_by_key(key_values, group_key, df.count())
        .groupBy(*group_key)
        .agg(*aggregate_each("min", "feed_updated_at"), *aliased_exprs(**count_exprs))
    )

    def build_check_exprs(
        index: int, spec: Expectations, column: str
    ) -> tuple[str, str, str]:
        may_be_shared = (
            f"separators >= {len(key_columns)}"
            if (key_columns := spec.unique_keys.get(column))
            else "false"
        )
        return (
            repr(spec.model),
            f"IF(column_name = {column!r}, rows_{index}, 0L)",
            may_be_shared,
        )

    return (
        key_counts.withColumns(
            expr_map(
                separators="octet_length(key_value) - octet_length(replace(key_value, '|'))"
            )
        )
        .selectExpr(
            "*",
            _stack_sql(
                [build_check_exprs(*check) for check in checks],
                "model",
                "row_count",
                "may_be_shared",
            ),
        )
        .where("row_count > IF(may_be_shared, 0, 1)")
        .select(
            "model",
            "column_name",
            *SNAPSHOT_KEY,
            "key_value",
            "row_count",
            "may_be_shared",
        )
    )


def find_duplicate_keys(models: Models, suite: Sequence[Expectations]) -> DataFrame:
    """Return the key values that violate a uniqueness check within a chart, with their ``row_count``."""
    candidates = _union(
        _candidate_duplicate_keys(*group)
        for group in _group_by_table(models, (spec for spec in suite if spec.unique))
    )
    return candidates.where("row_count > 1").drop("feed_updated_at", "may_be_shared")


def find_failures(models: Models, suite: Sequence[Expectations]) -> DataFrame:
    """Return one row per snapshot and failed check; ``failures`` counts invalid rows or duplicated values.

    A key that may collide across charts gets its own row with ``shared_key`` set, even if it has no failures.
    """
    failure_dfs = [
        _row_failures(*group)
        for group in _group_by_table(
            models, (spec for spec in suite if spec.row_faults())
        )
    ]
    uniqueness_exprs = expr_map(
        rule="'unique'",
        shared_key="IF(may_be_shared, key_value, NULL)",
        failures="int(row_count > 1)",
    )
    for group in _group_by_table(models, (spec for spec in suite if spec.unique)):
        failure_dfs.append(
            _candidate_duplicate_keys(*group)
            .withColumns(uniqueness_exprs)
            .select(*FAILURES_SCHEMA)
        )
    return (
        _union(failure_dfs)
        .groupBy(*SNAPSHOT_KEY, *CHECK_KEY, "shared_key")
        .agg(*aggregate_each("sum", "failures"))
    )


def _declared_checks(spark: SparkSession, suite: Sequence[Expectations]) -> DataFrame:
    values_sql = ", ".join(str(check) for spec in suite for check in spec.checks())
    return spark.sql(f"VALUES {values_sql}").toDF(*CHECK_KEY)


def build_check_report(failures: DataFrame, suite: Sequence[Expectations]) -> DataFrame:
    """Return one row per declared check, with its total failure count across all charts."""
    failure_count_sql = (
        "IF(shared_key IS NULL, sum(failures), bigint(count(*) + sum(failures) > 1))"
    )
    failure_counts = (
        failures.groupBy(*CHECK_KEY, "shared_key")
        .agg(*aliased_exprs(failures=failure_count_sql))
        .drop("shared_key")
    )
    zero_counts = _declared_checks(failures.sparkSession, suite).withColumns(
        expr_map(failures="0L")
    )
    totals = (
        failure_counts.unionByName(zero_counts)
        .groupBy(*CHECK_KEY)
        .agg(*aggregate_each("sum", "failures"))
    )
    return totals.withColumns(expr_map(passed="failures = 0"))
