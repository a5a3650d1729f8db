"""Evaluate data quality checks in a single batch.

Running the checks individually would recompute each view several times and join every child to its parent.
Instead, each model is scanned once and emits each key once, regardless of how many checks use it. A single
aggregation by column and value, with a row count per model, then evaluates all of them. Partial aggregation
combines duplicates before the shuffle, so hot keys do not cause skew.
"""

import logging
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.operators.frames import create_local_dataframe, union_all
from patronage.operators.sieve import flag_possible_duplicates
from patronage.scratch import materialize_as_parquet

log = logging.getLogger(__name__)

REPORT_SCHEMA = "model string, column_name string, check_name string, severity string, failures bigint, status string"


@dataclass(frozen=True)
class ColumnCheck:
    """A check on a single column. `name` determines what counts as a failure.

    - `not_null`: a row with a null value.
    - `unique`: a distinct non-null value that occurs more than once.
    - `accepted_values`: a distinct non-null value outside `allowed`.
    - `relationships`: a row whose non-null value is not in the same column of `parent`.
    """

    model: str
    column: str
    name: str
    allowed: Sequence = ()
    parent: str | None = None
    severity: str = "error"

    @property
    def inputs(self) -> tuple[str, ...]:
        """The names of the models that the check reads."""
        return (self.model, self.parent) if self.parent else (self.model,)


@dataclass(frozen=True)
class RuleCheck:
    """A business rule check. Each row that `violations` returns for the models in `inputs` is a failure.

    If the rule only looks for keys missing from some of its models, set `compared_key` to the key column. The rule
    then receives the distinct unmatched keys, including null, from the aggregation shared with the column checks.
    """

    model: str
    name: str
    violations: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    severity: str = "error"
    column: str = ""
    compared_key: str | None = None


Check = ColumnCheck | RuleCheck


class CheckResult(NamedTuple):
    """The result of one check. `status` is `pass` if there are no failures, else the severity (`warn` or `error`)."""

    model: str
    column_name: str
    check_name: str
    severity: str
    failures: int
    status: str


def run_checks(
    checks: Sequence[Check],
    models: Mapping[str, DataFrame],
    stored: Collection[str] = (),
    grouped: Collection[tuple[str, str]] = (),
) -> list[CheckResult]:
    """Evaluate all checks in one batch, without failing fast, and log those that fail.

    `stored` names the models that are cheap to scan and may be read a second time to avoid shuffling their keys.
    `grouped` lists (model, column) pairs where the model is already partitioned by the column, so duplicates
    can be detected without a shuffle.
    """
    if not checks:
        return []
    models, duplicate_flags = dict(models), {}
    for model, key in _get_standalone_unique_keys(checks):
        flag_column = f"_may_repeat_{len(duplicate_flags)}"
        if (model, key) in grouped:
            models[model] = models[model].withColumn(
                flag_column, F.count("*").over(Window.partitionBy(key)) > 1
            )
        elif model in stored:
            models[model] = flag_possible_duplicates(models[model], [key], flag_column)
        else:
            continue
        duplicate_flags[model, key] = F.col(flag_column)

    failures_by_check = dict(_count_failures(checks, models, duplicate_flags).collect())
    results = []
    for check_id, check in enumerate(checks):
        failures = failures_by_check.get(check_id) or 0
        status = check.severity if failures else "pass"
        results.append(
            CheckResult(
                check.model, check.column, check.name, check.severity, failures, status
            )
        )
        if failures:
            log.warning(
                "%s: %s %s %s has %d failures",
                status,
                check.model,
                check.column,
                check.name,
                failures,
            )
    return results


def build_check_report(
    spark: SparkSession, results: Sequence[CheckResult]
) -> DataFrame:
    """Return the results as a DataFrame with one row per check."""
    return create_local_dataframe(spark, results, REPORT_SCHEMA).coalesce(1)


def _get_standalone_unique_keys(checks: Sequence[Check]) -> list[tuple[str, str]]:
    """Return (model, column) for unique keys that are not compared across models, so only duplicates matter."""
    unique_keys, compared_keys = set(), set()
    for check in checks:
        if isinstance(check, RuleCheck):
            compared_keys.update((model, check.compared_key) for model in check.inputs)
        elif check.name == "relationships":
            compared_keys.update((model, check.column) for model in check.inputs)
        elif check.name == "unique":
            unique_keys.add((check.model, check.column))
    return sorted(unique_keys - compared_keys)


def _count_failures(
    checks: Sequence[Check],
    models: Mapping[str, DataFrame],
    duplicate_flags: Mapping[tuple[str, str], Column],
) -> DataFrame:
    """Return each check's index (`check`) and failure count (`failures`)."""
    rules = {
        check_id: check
        for check_id, check in enumerate(checks)
        if isinstance(check, RuleCheck)
    }
    value_checks = {
        check_id: check
        for check_id, check in enumerate(checks)
        if check_id not in rules or check.compared_key
    }
    value_failures = (
        _count_failures_per_value(value_checks, models, duplicate_flags)
        if value_checks
        else None
    )
    if value_checks.keys() & rules.keys():
        value_failures = materialize_as_parquet(
            value_failures.filter(
                " OR ".join(f"faults_{check_id} > 0" for check_id in value_checks)
            )
        )

    def get_rule_input(check_id: int, input_index: int) -> DataFrame:
        df = models[rules[check_id].inputs[input_index]]
        key = rules[check_id].compared_key
        if not key:
            return df
        unmatched_keys = value_failures.filter(
            f"faults_{check_id} > 0 AND holders_{check_id}[{input_index}]"
        )
        return unmatched_keys.select(
            F.col("value").cast(df.schema[key].dataType).alias(key)
        )

    failure_counts = []
    if totals := ", ".join(
        f"{check_id}, sum(faults_{check_id})"
        for check_id in value_checks
        if check_id not in rules
    ):
        failure_counts.append(
            value_failures.selectExpr(f"map({totals}) AS totals").selectExpr(
                "explode(totals) AS (check, failures)"
            )
        )
    for check_id, rule in rules.items():
        violations = rule.violations(
            *(
                get_rule_input(check_id, input_index)
                for input_index in range(len(rule.inputs))
            )
        )
        failure_counts.append(
            violations.select(
                F.lit(check_id).alias("check"), F.count("*").alias("failures")
            )
        )
    return union_all(failure_counts)


def _count_failures_per_value(
    checks: Mapping[int, Check],
    models: Mapping[str, DataFrame],
    duplicate_flags: Mapping[tuple[str, str], Column],
) -> DataFrame:
    """Return each checked `value` with its failure count per check, as `faults_<check_id>`.

    For a rule check, a value fails if it is present in some but not all of the input models.
    `holders_<check_id>` indicates which models contain it.
    """
    models_by_group: dict[str | int, list[str]] = {}
    structs_by_model = defaultdict(list)

    def register_counter(
        group: str | int, model: str, column: str, condition: Column
    ) -> str:
        """Register a column and return SQL for its row count per value. Models in a group are aggregated together."""
        group_models = models_by_group.setdefault(group, [])
        group_id = list(models_by_group).index(group)
        if model not in group_models:
            struct_sql = f"struct({group_id} AS family, CAST({column} AS STRING) AS value, {len(group_models)} AS member)"
            structs_by_model[model].append(F.when(condition, F.expr(struct_sql)))
            group_models.append(model)
        return f"if(family = {group_id}, rows_{group_models.index(model)}, 0)"

    def register_key_counter(model: str, column: str) -> str:
        return register_counter(
            column, model, column, duplicate_flags.get((model, column), F.lit(True))
        )

    def build_failure_count_sql(check_id: int, check: ColumnCheck) -> str:
        column, value = check.column, F.col(check.column)
        match check.name:
            case "not_null":
                return register_counter(check_id, check.model, column, value.isNull())
            case "accepted_values":
                return f"int({register_counter(check_id, check.model, column, ~value.isin(*check.allowed))} > 0)"
            case "unique":
                return f"int(value IS NOT NULL AND {register_key_counter(check.model, column)} > 1)"
            case "relationships":
                child_count, parent_count = (
                    register_key_counter(model, column) for model in check.inputs
                )
                return f"if(value IS NOT NULL AND {parent_count} = 0, {child_count}, 0)"
        raise ValueError(f"There is no check called {check.name}.")

    result_exprs = []
    for check_id, check in checks.items():
        if isinstance(check, ColumnCheck):
            result_exprs.append(
                f"{build_failure_count_sql(check_id, check)} AS faults_{check_id}"
            )
        else:
            exists_exprs = [
                f"{register_key_counter(model, check.compared_key)} > 0"
                for model in check.inputs
            ]
            result_exprs.append(
                f"int(({' OR '.join(exists_exprs)}) AND NOT ({' AND '.join(exists_exprs)})) AS faults_{check_id}"
            )
            result_exprs.append(
                f"array({', '.join(exists_exprs)}) AS holders_{check_id}"
            )
    model_indices = range(max(map(len, models_by_group.values())))
    return (
        union_all(
            models[model].select(F.inline(F.array(*structs)))
            for model, structs in structs_by_model.items()
        )
        .filter(F.isnotnull("family"))
        .groupBy("family", "value")
        .agg(
            *(
                F.expr(f"count_if(member = {model_index}) AS rows_{model_index}")
                for model_index in model_indices
            )
        )
        .selectExpr("value", *result_exprs)
    )
