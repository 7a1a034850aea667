"""Data quality checks for the models. A check returns its violations and passes when there are none."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import KW_ONLY, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import IntegralType

from kerbside.models.catalog import Models
from kerbside.models.tracking import repartition_feed
from kerbside.operators.joins import union_all
from kerbside.rules import COMMUTE_KEY, LINE_KEY, POLL_KEY, SERIES_KEY

TRACKED_MODELS = ("int_bus_polls", "int_bus_observations")
LEG_ERROR_EXPR = """
    CASE WHEN board_sequence IS NULL THEN 'board_not_on_route'
         WHEN alight_sequence IS NULL THEN 'alight_not_on_route'
         WHEN alight_sequence <= board_sequence THEN 'wrong_order'
    END
"""


@dataclass(frozen=True)
class Check(ABC):
    """Base class for data quality checks. A check with severity ``warn`` is reported but never fails a build."""

    model: str
    _: KW_ONLY
    severity: str = "error"

    @property
    @abstractmethod
    def name(self) -> str: ...

    @abstractmethod
    def violations(self, models: Models) -> DataFrame: ...


class RowCheck(Check):
    """A check that evaluates each row independently, so all of a model's row checks can share one scan."""

    @abstractmethod
    def is_violated(self) -> Column: ...

    def violations(self, models: Models) -> DataFrame:
        return models[self.model].filter(self.is_violated())


@dataclass(frozen=True)
class NotNull(RowCheck):
    column: str

    @property
    def name(self) -> str:
        return f"not_null:{self.column}"

    def is_violated(self) -> Column:
        return isnull(self.column)


@dataclass(frozen=True)
class ValidLegs(RowCheck):
    """Check that both of a leg's stops are on its route, with the boarding stop first."""

    name = "valid_legs"

    def is_violated(self) -> Column:
        return isnotnull(F.expr(LEG_ERROR_EXPR))


@dataclass(frozen=True)
class Unique(Check):
    """Report one violation per duplicate key. Keys containing a null are ignored.

    Keys are compared as pipe-delimited strings. ``made_from`` lists the string columns that a composite key column
    is derived from.
    """

    key: tuple[str, ...]
    made_from: tuple[str, ...] = ()
    name = "unique"

    def key_text(self, df: DataFrame) -> Column:
        """Return the key as a pipe-delimited string, with timestamps as epoch microseconds."""
        dtypes = dict(df.dtypes)
        parts = [
            f"unix_micros({name})" if dtypes[name] == "timestamp" else name
            for name in self.key
        ]
        return F.expr(" || '|' || ".join(f"string({part})" for part in parts))

    def count_keys(self, models: Models, **also: Column) -> DataFrame:
        """Return ``n_rows`` and the extra counts in ``also`` for each potentially duplicated ``key_text``.

        All other keys are rolled up into one row with a null ``key_text``.

        Rows are first grouped by the key columns, which avoids a shuffle when they are already partitioned by series.
        Two such groups can only have the same ``key_text`` if a value contains the pipe delimiter.
        """
        counts = [
            count.alias(name)
            for name, count in {"n_rows": F.count("*"), **also}.items()
        ]

        def count_by_key(subset: Models) -> DataFrame:
            df = subset[self.model]
            if self.model == "stg_arrivals" or (
                self.model in TRACKED_MODELS and subset.is_stored(self.model)
            ):
                df = repartition_feed(df, subset.slices, *POLL_KEY)
            return df.groupBy(*self.made_from, *self.key).agg(*counts)

        key_counts = (
            models.per_stop(count_by_key)
            if self.model in TRACKED_MODELS
            else count_by_key(models)
        )
        string_cols = self.made_from or [
            name for name, dtype in key_counts.dtypes if dtype == "string"
        ]
        may_be_duplicate = (col("n_rows") > 1) | concat(*string_cols).contains("|")
        return (
            key_counts.withColumn(
                "key_text", when(may_be_duplicate, self.key_text(key_counts))
            )
            .groupBy("key_text")
            .agg(
                F.expr("sum(if(key_text IS NULL, 0, n_rows)) AS n_rows"),
                *[F.sum(name).alias(name) for name in also],
            )
        )

    def violations(self, models: Models) -> DataFrame:
        return self.count_keys(models).filter("n_rows > 1")


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Report one violation per distinct value not in ``values``. Nulls are ignored."""

    column: str
    values: tuple[object, ...]

    @property
    def name(self) -> str:
        return f"accepted_values:{self.column}"

    def violations(self, models: Models) -> DataFrame:
        df, value = models[self.model], col(self.column)
        invalid_df = df.filter(~self._is_accepted(df))
        return invalid_df.groupBy(value.cast("string").alias("value_text")).agg(
            F.count("*").alias("n_rows")
        )

    def _is_accepted(self, df: DataFrame) -> Column:
        """Build the accepted-values predicate. Consecutive integers use a range test to allow min/max file skipping."""
        value = col(self.column)
        accepted = list(self.values)
        is_integral = isinstance(df.schema[self.column].dataType, IntegralType) and {
            *map(type, accepted)
        } == {int}
        if is_integral and accepted == list(
            range(accepted[0], accepted[0] + len(accepted))
        ):
            return value.between(accepted[0], accepted[-1])
        return value.isin(accepted)


@dataclass(frozen=True)
class Relationship(Check):
    """Check referential integrity: every non-null value must exist in the parent model's column of the same name."""

    column: str
    parent: str

    @property
    def name(self) -> str:
        return f"relationships:{self.column}"

    def violations(self, models: Models) -> DataFrame:
        parent_keys = models[self.parent].select(self.column).distinct()
        return (
            models[self.model]
            .dropna(subset=[self.column])
            .join(parent_keys, self.column, "left_anti")
        )


CHECKS: tuple[Check, ...] = (
    Unique("stg_arrivals", ("polled_at", *SERIES_KEY, "slot")),
    NotNull("stg_arrivals", "polled_at"),
    NotNull("stg_arrivals", "bus_stop_code"),
    NotNull("stg_arrivals", "service_no"),
    NotNull("stg_arrivals", "estimated_arrival"),
    NotNull("stg_arrivals", "is_monitored"),
    AcceptedValues("stg_arrivals", "slot", (1, 2, 3)),
    Unique("stg_bus_stops", ("bus_stop_code",)),
    NotNull("stg_bus_stops", "bus_stop_code"),
    Unique("stg_bus_routes", (*LINE_KEY, "stop_sequence")),
    NotNull("stg_bus_routes", "bus_stop_code"),
    Relationship("stg_bus_routes", "bus_stop_code", "stg_bus_stops", severity="warn"),
    Unique("stg_bus_services", LINE_KEY),
    Unique("int_bus_polls", (*SERIES_KEY, "polled_at")),
    Unique("int_bus_observations", ("call_id", "polled_at"), made_from=SERIES_KEY),
    NotNull("int_bus_observations", "call_id"),
    Unique("dim_stops", ("bus_stop_code",)),
    NotNull("dim_stops", "bus_stop_code"),
    NotNull("dim_routes", "service_no"),
    AcceptedValues("commute_legs", "trip", ("to_work", "to_home")),
    AcceptedValues("commute_legs", "route", ("A", "B")),
    ValidLegs("commute_legs"),
)


def get_checks_by_type(check_type: type[Check]) -> list[Check]:
    return [check for check in CHECKS if isinstance(check, check_type)]


def find_check(model: str, name: str) -> Check:
    for check in CHECKS:
        if (check.model, check.name) == (model, name):
            return check
    raise ValueError(f"{model} has no check called {name}")


def _group_by_model(checks: Iterable[Check]) -> dict[str, list[Check]]:
    grouped = defaultdict(list)
    for check in checks:
        grouped[check.model].append(check)
    return grouped


def _literal_columns(**values: str) -> list[Column]:
    return [lit(value).alias(name) for name, value in values.items()]


def _count_failures(df: DataFrame, agg_exprs: dict[Check, str]) -> DataFrame:
    """Return one row per check, counting its failures with the corresponding SQL aggregate over ``df``."""
    results = [
        f"'{check.model}', '{check.name}', '{check.severity}', {expr}"
        for check, expr in agg_exprs.items()
    ]
    return df.selectExpr(
        f"stack({len(results)}, {', '.join(results)}) AS (model, check_name, severity, failures)"
    )


def _check_model(
    models: Models, model: str, checks: Sequence[Check]
) -> Iterator[DataFrame]:
    """Yield failure counts for a model's checks. Its row checks and uniqueness check share a single scan."""
    aliases = {
        check: f"n_{index}"
        for index, check in enumerate(checks)
        if isinstance(check, RowCheck)
    }
    failure_counts = {
        name: count_if(check.is_violated()) for check, name in aliases.items()
    }
    shared_aggs = {
        check: f"coalesce(sum({name}), 0)" for check, name in aliases.items()
    }
    if unique_check := next(
        (check for check in checks if isinstance(check, Unique)), None
    ):
        shared_aggs[unique_check] = "count_if(n_rows > 1)"
        yield _count_failures(
            unique_check.count_keys(models, **failure_counts), shared_aggs
        )
    elif failure_counts:
        yield _count_failures(
            models[model].agg(
                *[count.alias(name) for name, count in failure_counts.items()]
            ),
            shared_aggs,
        )
    for check in checks:
        if check not in shared_aggs:
            yield _count_failures(check.violations(models), {check: "count(*)"})


def quality_report(models: Models, checks: Sequence[Check] = CHECKS) -> DataFrame:
    """Return one row per check with its number of ``failures`` and a ``status`` of pass, warn or fail."""
    results = [
        df
        for model, group in _group_by_model(checks).items()
        for df in _check_model(models, model, group)
    ]
    status = F.expr(
        "CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END"
    )
    return union_all(results).withColumn("status", status)


def duplicate_keys(models: Models) -> DataFrame:
    """Return the violations of all uniqueness checks."""
    return union_all(
        check.violations(models).select(*_literal_columns(model=check.model), "*")
        for check in get_checks_by_type(Unique)
    )


def unaccepted_values(models: Models) -> DataFrame:
    """Return the violations of all accepted-values checks."""
    return union_all(
        check.violations(models).select(
            *_literal_columns(model=check.model, column_name=check.column), "*"
        )
        for check in get_checks_by_type(AcceptedValues)
    )


def null_counts(models: Models) -> DataFrame:
    """Return row and null counts for every not-null check, using one scan per model."""

    def build_result_struct(check: NotNull) -> Column:
        labels = _literal_columns(model=check.model, column_name=check.column)
        return struct(
            *labels,
            F.count("*").alias("n_rows"),
            count_if(check.is_violated()).alias("n_null"),
        )

    return union_all(
        models[model].agg(array(*map(build_result_struct, group)).alias("results"))
        for model, group in _group_by_model(get_checks_by_type(NotNull)).items()
    ).select(inline("results"))


def orphan_route_stops(models: Models) -> DataFrame:
    """Return the route rows whose stop is missing from ``stg_bus_stops``."""
    orphans = find_check("stg_bus_routes", "relationships:bus_stop_code").violations(
        models
    )
    return orphans.select(*LINE_KEY, "stop_sequence", "bus_stop_code")


def invalid_commute_legs(models: Models) -> DataFrame:
    """Return the commute legs whose stops are not on the route or are out of order.

    On a loop route, one pairing of a leg's stops may be invalid while another is valid.
    """
    stop_cols = ["board_stop", "alight_stop", "board_sequence", "alight_sequence"]
    invalid_df = find_check("commute_legs", "valid_legs").violations(models)
    return invalid_df.select(
        *COMMUTE_KEY,
        "leg",
        *LINE_KEY,
        *stop_cols,
        F.expr(LEG_ERROR_EXPR).alias("reason"),
    )
