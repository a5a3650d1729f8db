from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import pytest

from patronage import Namespace
from patronage.plans import lineage
from patronage.plans.build import REPORT_TABLE, BuildFailed, Checks, build_models
from patronage.quality.model_checks import MODEL_CHECKS
from tests.comparing import assert_same_rows
from tests.extracts import make_purchase, make_valid_tables, write_extract

JULY = datetime(2024, 7, 1)
AUGUST = datetime(2024, 8, 1)
FIRST_PURCHASE = make_purchase("o1", "A", "2024-06-01", "10", customer_city="here")
SECOND_PURCHASE = make_purchase("o2", "A", "2024-07-15", "20", customer_city="there")


@pytest.fixture
def sources(spark, tmp_path_factory):
    def create_source_namespace(tables):
        extract_dir = write_extract(tmp_path_factory.mktemp("extract"), **tables)
        return Namespace.scratch(spark, "bronze").attach_extract(extract_dir)

    return create_source_namespace


def test_stage_order_respects_model_and_check_dependencies():
    stage_by_model = {
        model: index for index, models in enumerate(lineage.STAGES) for model in models
    }
    assert all(
        stage_by_model[parent] < stage_by_model[model]
        for model, parents in lineage.PARENTS.items()
        for parent in parents
    )
    assert all(
        stage_by_model[model] <= stage_by_model[check.model]
        for check in MODEL_CHECKS
        for model in check.inputs
    )
    assert lineage.DESCRIPTIONS.keys() == stage_by_model.keys()


def test_model_selection_includes_ancestors():
    assert lineage.with_ancestors(["customer_orders"]) == [
        "stg_customers",
        "stg_orders",
        "customer_orders",
    ]
    with pytest.raises(ValueError, match="no models called"):
        lineage.with_ancestors(["customer_horoscope"])


def test_warning_does_not_fail_quality_gate(sources, namespace):
    overpaid_tables = make_valid_tables(FIRST_PURCHASE) | {
        "order_payments": [{"order_id": "o1", "payment_value": Decimal(11)}]
    }
    result = build_models(sources(overpaid_tables), namespace, JULY, checks=Checks.GATE)
    assert result.having("built") == list(lineage.MODELS)
    assert_same_rows(
        namespace.read(REPORT_TABLE).groupBy("status").count(),
        [("pass", 54), ("warn", 1)],
    )


def test_failed_check_skips_only_downstream_models(spark, sources, namespace):
    orphan_payment_tables = make_valid_tables(FIRST_PURCHASE) | {
        "order_payments": [{"order_id": "unknown"}]
    }
    with pytest.raises(BuildFailed) as exc_info:
        build_models(
            sources(orphan_payment_tables), namespace, JULY, checks=Checks.GATE
        )
    skipped = exc_info.value.result.having("skipped")
    assert exc_info.value.result.having("failed") == ["stg_order_payments"]
    assert skipped == [
        "order_payments_summary",
        "dim_customers",
        "customer_rfm",
        "customer_ltv",
    ]
    assert not any(
        spark.catalog.tableExists(namespace.qualified(model)) for model in skipped
    )
    assert not any(
        Path(namespace.location.removeprefix("file:"), model).exists()
        for model in skipped
    )
    assert namespace.read("customer_churn_risk").count() == 1
    assert namespace.read(REPORT_TABLE).filter("status = 'error'").count() == 1


def test_rerun_completes_interrupted_build_and_is_idempotent(sources, namespace):
    def run_build(source, as_of):
        build_models(
            source,
            namespace,
            as_of,
            models=[lineage.ITEMS_MODEL, lineage.HISTORY_MODEL],
            checks=Checks.SKIP,
        )

    def read_history():
        return namespace.read(lineage.HISTORY_MODEL).select(
            "customer_city", "valid_from", "valid_to"
        )

    run_build(sources(make_valid_tables(FIRST_PURCHASE)), JULY)
    updated_source = sources(make_valid_tables(FIRST_PURCHASE, SECOND_PURCHASE))
    with patch(
        "patronage.plans.build.advance_location_history", side_effect=OSError
    ), pytest.raises(OSError):
        run_build(updated_source, AUGUST)
    assert_same_rows(read_history(), [("here", JULY, None)])

    for _ in range(2):
        run_build(updated_source, AUGUST)
        assert_same_rows(
            read_history(), [("here", JULY, AUGUST), ("there", AUGUST, None)]
        )
        assert_same_rows(
            namespace.read(lineage.ITEMS_MODEL).select("order_id"), [("o1",), ("o2",)]
        )
