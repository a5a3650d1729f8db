"""Scheduled refresh jobs from raw CSV files to validated marts, with helpers to prepare their sources."""

import logging
from collections.abc import Collection
from datetime import datetime, timedelta
from functools import partial

from patronage.functions.parsing import Forms
from patronage.models.marketplace import Marketplace
from patronage.plans.build import (
    BuildResult,
    Checks,
    build_models,
    run_standalone_checks,
)
from patronage.plans.inventory import count_rows
from patronage.quality.quarantine import quarantine_ambiguous_ids, quarantine_sources
from patronage.quality.suite import CheckResult
from patronage.session import run_parallel_jobs
from patronage.sources.bronze import report_load, store_sources
from patronage.sources.csv_files import SOURCE_BY_TOP_NAME, CsvFiles
from patronage.sources.csv_typing import read_csv
from patronage.sources.namespace import Namespace, source_table_name
from patronage.sources.schemas import (
    LOOKUP_SOURCE,
    LOOKUP_SCHEMA,
    MODEL_SOURCES,
    RAW_SCHEMAS,
)

log = logging.getLogger(__name__)


def run_daily_refresh(
    raw_folder: str,
    namespace: Namespace,
    run_time: datetime,
    *,
    lookup_path: str | None = None,
    checks: Checks = Checks.RECORD,
    lookback: timedelta | None = None,
    source_pattern: str = SOURCE_BY_TOP_NAME,
    single_line: Collection[str] = (),
    forms: Forms = Forms.EXPORTED,
    landing: Namespace | None = None,
) -> BuildResult:
    """Overwrite the bronze tables from a full source export, then build and validate the models.

    The category lookup is loaded from `lookup_path`, falling back to the raw folder and then the existing table.
    A missing source fails the run before any write. Invalid records are loaded and counted in `load_report`.
    If `landing` is given, the files are loaded there and the models read only the rows that are not quarantined.
    """
    files = CsvFiles(
        namespace.spark, raw_folder, source_pattern, single_line=single_line
    )
    if missing_sources := RAW_SCHEMAS.keys() - files.file_counts.keys():
        raise FileNotFoundError(
            f"{raw_folder} holds no files for {sorted(missing_sources)}."
        )
    _load_sources(files, lookup_path, landing or namespace, forms)
    if landing:
        prepare_clean_sources(landing, namespace)
    build_job = partial(
        build_models, namespace, namespace, run_time, checks=checks, lookback=lookback
    )
    result, invalid_counts = run_parallel_jobs(
        namespace.spark,
        build_job,
        partial(report_load, landing or namespace, RAW_SCHEMAS),
    )
    result.invalid_records = invalid_counts
    return result


def run_landing_refresh(
    raw_folder: str,
    lookup_path: str | None,
    namespace: Namespace,
    run_time: datetime,
    *,
    source_pattern: str = SOURCE_BY_TOP_NAME,
    single_line: Collection[str] = (),
) -> BuildResult:
    """Refresh the models from landing files that may be incomplete or invalid. Failed checks do not stop the run.

    A source with no files is treated as empty. Customers, orders, products and sellers with a null or duplicate
    primary key are quarantined in `quarantine_<source>` to prevent join fan-out.
    """
    spark = namespace.spark
    _load_sources(
        CsvFiles(spark, raw_folder, source_pattern, single_line=single_line),
        lookup_path,
        namespace,
        Forms.LANDED,
    )
    valid_views = quarantine_ambiguous_ids(Marketplace(namespace.source), namespace)
    validated_namespace = Namespace(
        spark, f"{namespace.name}_screened", f"{namespace.location}/_screened"
    )
    for source in MODEL_SOURCES:
        table = namespace.qualified(valid_views.get(source, source_table_name(source)))
        validated_namespace.publish_view(
            source_table_name(source), f"SELECT * FROM {table}", reads=namespace
        )

    result, invalid_counts, quarantine_counts = run_parallel_jobs(
        spark,
        partial(build_models, validated_namespace, namespace, run_time),
        partial(report_load, namespace, RAW_SCHEMAS),
        count_rows(
            namespace, [f"quarantine_{source}" for source in valid_views]
        ).collect,
    )
    result.invalid_records = invalid_counts
    result.set_aside_records = {
        table.removeprefix("quarantine_"): count
        for table, count in quarantine_counts
        if count
    }
    for source, count in sorted(result.set_aside_records.items()):
        log.warning(
            "%d records of %s are set aside, because their id is missing or repeats",
            count,
            source,
        )
    return result


def refresh_lookup(path: str, namespace: Namespace) -> list[CheckResult]:
    """Overwrite the category lookup from its CSV file and check that categories are non-null and unique."""
    lookup_df = namespace.table(LOOKUP_SOURCE).overwrite(
        read_csv(namespace.spark, path, LOOKUP_SCHEMA)
    )
    return run_standalone_checks("stg_category_translation", lookup_df, namespace)


def prepare_clean_sources(source: Namespace, target: Namespace) -> None:
    """Publish the sources to `target`, quarantining rows that would fail a gated build.

    Sources with no quarantine rules are published as pass-through views.
    """
    if target.location == source.location:
        raise ValueError("The clean sources need a namespace of their own.")
    quarantined_dfs = quarantine_sources(Marketplace(source.source), target)
    for table in (
        source_table_name(name) for name in MODEL_SOURCES if name not in quarantined_dfs
    ):
        target.publish_view(
            table, f"SELECT * FROM {source.qualified(table)}", reads=source
        )


def _load_sources(
    files: CsvFiles, lookup_path: str | None, namespace: Namespace, forms: Forms
) -> None:
    sources = list(RAW_SCHEMAS)
    if lookup_path:
        namespace.table(LOOKUP_SOURCE).overwrite(
            read_csv(namespace.spark, lookup_path, LOOKUP_SCHEMA)
        )
    elif LOOKUP_SOURCE in files.file_counts:
        sources.append(LOOKUP_SOURCE)
    elif not namespace.table(LOOKUP_SOURCE).exists():
        raise FileNotFoundError(
            f"{LOOKUP_SOURCE} is neither given, nor in {files.folder}, nor stored already."
        )
    store_sources(files, sources, namespace, forms)
