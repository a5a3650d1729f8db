"""Build the models from bronze tables, optionally gated on data quality checks."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from enum import StrEnum
from functools import cache, partial
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame

from patronage.columns import (
    ADDRESS_COLUMNS,
    TOTAL_PAYMENT_VALUE,
    CUSTOMER_UNIQUE_ID,
    PURCHASED_AT,
)
from patronage.incremental.history import (
    CLOSE_DATE_PARTITIONING,
    advance_location_history,
)
from patronage.incremental.items import PURCHASE_MONTH_PARTITIONING, load_new_items
from patronage.models.marketplace import Marketplace
from patronage.plans import lineage
from patronage.quality.model_checks import get_runnable_checks
from patronage.quality.suite import Check, CheckResult, build_check_report, run_checks
from patronage.scratch import materialize_as_parquet, materialize_bucketed
from patronage.session import run_concurrently, run_parallel_jobs
from patronage.sources.namespace import Namespace, source_table_name
from patronage.sources.tables import PartitionedTable

REPORT_TABLE = "quality_report"

# Expensive views read by both the marts and the checks, mapped to the required columns.
SHARED_VIEWS = {
    "customer_orders": (
        "order_id",
        CUSTOMER_UNIQUE_ID,
        "order_status",
        PURCHASED_AT,
        "is_delivered_late",
        *ADDRESS_COLUMNS,
    ),
    "order_payments_summary": ("order_id", TOTAL_PAYMENT_VALUE),
    "stg_order_reviews": ("order_id", "review_score"),
}


class Checks(StrEnum):
    """How a build handles data quality checks."""

    RECORD = "record"  # Build all models, then run the checks and write the report
    GATE = "gate"  # Validate each stage before the next, and skip models downstream of a failure
    SKIP = "skip"


@dataclass
class BuildResult:
    """Each model's status (`built`, `failed` or `skipped`) and the results of the checks that ran.

    A refresh also reports invalid and quarantined record counts for each source that has any.
    """

    statuses: dict[str, str] = field(default_factory=dict)
    checks: list[CheckResult] = field(default_factory=list)
    invalid_records: dict[str, int] = field(default_factory=dict)
    set_aside_records: dict[str, int] = field(default_factory=dict)

    def having(self, *statuses: str) -> list[str]:
        """Return the models with any of the given statuses."""
        return [model for model, status in self.statuses.items() if status in statuses]


class BuildFailed(Exception):
    """Raised when a check fails in a gated build. All models not downstream of the failure have been built."""

    def __init__(self, result: BuildResult):
        super().__init__(
            f"Checks failed on {result.having('failed')}; skipped {result.having('skipped')}."
        )
        self.result = result


def build_models(
    source: Namespace,
    target: Namespace,
    run_time: datetime | None = None,
    *,
    models: Collection[str] = lineage.MODELS,
    checks: Checks = Checks.RECORD,
    lookback: timedelta | None = None,
    full_refresh: bool = False,
    unchanged: Collection[str] = (),
) -> BuildResult:
    """Build `models` and their upstream dependencies in `target` from `source`, which may be the same namespace.

    Publishes the views, merges new items and overwrites the marts. The location history is updated only
    if `run_time` is given. Each table is updated atomically and all state is persisted, so an interrupted
    build can be completed by rerunning it. Warnings never block the build.
    `lookback` and `full_refresh` apply to the item table; see `load_new_items`. Existing tables listed
    in `unchanged` are validated but not written.
    """
    required_models = [
        model
        for model in lineage.with_ancestors(models)
        if run_time or model != lineage.HISTORY_MODEL
    ]
    load_items = partial(load_new_items, lookback=lookback, full_refresh=full_refresh)
    builder = _Builder(
        source,
        target,
        required_models,
        run_time,
        load_items,
        is_checked=checks != Checks.SKIP,
    )
    result = BuildResult()
    for stage in lineage.STAGES if checks == Checks.GATE else [lineage.MODELS]:
        failed_or_skipped = set(result.having("failed", "skipped"))
        stage_models = [model for model in stage if model in required_models]
        ready_models = [
            model
            for model in stage_models
            if failed_or_skipped.isdisjoint(lineage.PARENTS.get(model, ()))
        ]
        result.statuses |= {
            model: "built" if model in ready_models else "skipped"
            for model in stage_models
        }
        stage_checks = (
            []
            if checks == Checks.SKIP
            else get_runnable_checks(
                ready_models, available=result.having("built", "failed")
            )
        )
        result.checks += builder.build(
            [model for model in ready_models if model not in unchanged], stage_checks
        )
        result.statuses |= {
            check.model: "failed" for check in result.checks if check.status == "error"
        }

    if checks != Checks.SKIP:
        target.table(REPORT_TABLE).overwrite(
            build_check_report(target.spark, result.checks)
        )
    if checks == Checks.GATE and result.having("failed"):
        raise BuildFailed(result)
    return result


def rebuild_mart(marketplace: Marketplace, name: str, target: Namespace) -> DataFrame:
    """Overwrite and return one mart, writing its standalone check results to `<name>_checks`."""
    build_mart, features = lineage.MARTS[name]
    # Materialize the features for all marts except the dimension, which reads them only once.
    features_df = (
        marketplace.people(features)
        if name == "dim_customers"
        else marketplace.stored_people(features)
    )
    mart_df = target.table(name).overwrite(build_mart(features_df))
    run_standalone_checks(name, mart_df, target)
    return mart_df


def run_standalone_checks(
    model: str, df: DataFrame, target: Namespace
) -> list[CheckResult]:
    """Run the checks that depend only on `model`, and write the results to `<model>_checks`."""
    results = run_checks(get_runnable_checks([model], available=[model]), {model: df})
    target.table(f"{model}_checks").overwrite(build_check_report(target.spark, results))
    return results


class _Builder:
    """Writes the models for a single build. The marts and the location history share one scan of the orders."""

    def __init__(
        self,
        source: Namespace,
        target: Namespace,
        required_models: Sequence[str],
        run_time: datetime | None,
        load_items: Callable[[Marketplace, PartitionedTable], int],
        is_checked: bool,
    ):
        self.source = source
        self.target = target
        self.run_time = run_time
        self.load_items = load_items
        self.market = Marketplace(source.source)
        self.features = [
            name
            for mart in required_models
            if mart in lineage.MARTS
            for name in lineage.MARTS[mart][1]
        ]
        if lineage.HISTORY_MODEL in required_models:
            self.features += ADDRESS_COLUMNS
        shared_views = [
            view for view in SHARED_VIEWS if is_checked and view in required_models
        ]
        self._shared = Marketplace(
            source.source,
            {view: _memoize(partial(self._store_view, view)) for view in shared_views},
        )
        self._shared_people = _memoize(
            lambda: self._shared.stored_people(self.features)
        )

    def build(
        self, models: Sequence[str], checks: Sequence[Check]
    ) -> list[CheckResult]:
        """Publish the views in `models` in order, write the tables concurrently, and run the checks.

        Checks that do not depend on these tables run in parallel with the writes.
        """
        tables = [model for model in models if model in lineage.TABLES]
        for model in models:
            if model not in tables:
                self._publish_view(model)
        deferred_checks = [check for check in checks if set(check.inputs) & set(tables)]
        run_independent_checks = partial(
            self._check, [check for check in checks if check not in deferred_checks]
        )
        write_jobs = (partial(self._write_table, table) for table in tables)
        independent_results, *_ = run_parallel_jobs(
            self.target.spark, run_independent_checks, *write_jobs
        )
        return independent_results + self._check(deferred_checks)

    def _check(self, checks: Sequence[Check]) -> list[CheckResult]:
        input_models = list({model for check in checks for model in check.inputs})
        model_dfs = dict(
            zip(
                input_models,
                run_concurrently(self.target.spark, self._rows, input_models),
                strict=True,
            )
        )
        return run_checks(
            checks,
            model_dfs,
            stored=[lineage.ITEMS_MODEL, "customer_orders"],
            grouped=lineage.GROUP_KEYS.items(),
        )

    def _rows(self, model: str) -> DataFrame:
        if model in self._shared.stored:
            return self._shared.stored[model]()
        return (
            self._shared.current_locations
            if model == "customer_location_current"
            else self.target.read(model)
        )

    def _store_view(self, model: str) -> DataFrame:
        columns = SHARED_VIEWS[model]
        if model == "customer_orders":
            return materialize_as_parquet(self.market.customer_orders.select(*columns))
        view_df = (
            self.market.reviews
            if model == "stg_order_reviews"
            else self.market.payments_summary
        )
        scratch_table = self.target.qualified(f"scratch_{uuid4().hex}")
        return materialize_bucketed(
            view_df.select(*columns), lineage.GROUP_KEYS[model], scratch_table
        )

    def _publish_view(self, model: str) -> None:
        if model in lineage.STAGING_VIEWS:
            view, source = lineage.STAGING_VIEWS[model]
            inputs = [self.source.qualified(source_table_name(source))]
        else:
            view = lineage.INTERMEDIATE_VIEWS[model]
            inputs = [
                self.target.qualified(parent) for parent in lineage.PARENTS[model]
            ]
        self.target.publish_view(
            model, view.sql(*inputs), view.description, reads=self.source
        )

    def _write_table(self, model: str) -> None:
        if model == lineage.ITEMS_MODEL:
            self.load_items(
                self.market,
                self.target.partitioned_table(model, PURCHASE_MONTH_PARTITIONING),
            )
        elif model == lineage.HISTORY_MODEL:
            history_table = self.target.partitioned_table(
                model, CLOSE_DATE_PARTITIONING
            )
            advance_location_history(
                self._shared_people().select(CUSTOMER_UNIQUE_ID, *ADDRESS_COLUMNS),
                history_table,
                self.run_time,
            )
        else:
            build_mart, _ = lineage.MARTS[model]
            self.target.table(model).overwrite(build_mart(self._shared_people()))


def _memoize(func: Callable) -> Callable:
    """Return a thread-safe memoized wrapper. The first caller runs `func` while the others wait for its result."""
    lock, cached_func = Lock(), cache(func)

    def wrapper():
        with lock:
            return cached_func()

    return wrapper
