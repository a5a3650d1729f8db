from patronage.quality.model_checks import get_runnable_checks
from patronage.quality.suite import ColumnCheck, run_checks
from tests.volumes import SINGLE_PASS_BYTES, ROWS, filler, shuffles_less_than


def test_stored_table_shuffles_only_candidate_duplicate_keys(spark, frame):
    keys = [*map(filler, range(ROWS)), filler(0), filler(0), filler(1), None]
    suite = [
        ColumnCheck("things", "key", "not_null"),
        ColumnCheck("things", "key", "unique"),
    ]
    with shuffles_less_than(spark, SINGLE_PASS_BYTES / 4):
        results = run_checks(
            suite, {"things": frame("key string", *zip(keys))}, stored=["things"]
        )
    assert [result.failures for result in results] == [1, 2]


def test_stored_table_with_non_key_checks_avoids_full_key_shuffle(spark, frame):
    rows = [
        *((filler(n), "kind") for n in range(ROWS)),
        (filler(0), None),
        ("single", None),
        (None, ""),
        (None, ""),
    ]
    suite = [
        ColumnCheck("things", "key", "unique"),
        ColumnCheck("things", "kind", "not_null"),
    ]
    with shuffles_less_than(spark, SINGLE_PASS_BYTES / 4):
        results = run_checks(
            suite,
            {"things": frame("key string, kind string", *rows)},
            stored=["things"],
        )
    assert [result.failures for result in results] == [1, 2]


def test_model_partitioned_by_key_is_not_reshuffled(spark, frame):
    keys = [
        *map(filler, range(ROWS)),
        filler(0),
        filler(0),
        filler(1),
        None,
        None,
        None,
    ]
    partitioned_df = frame("key string", *zip(keys)).repartition("key")
    suite = [
        ColumnCheck("things", "key", "not_null"),
        ColumnCheck("things", "key", "unique"),
    ]
    with shuffles_less_than(spark, 1.25 * SINGLE_PASS_BYTES):
        results = run_checks(
            suite, {"things": partitioned_df}, grouped=[("things", "key")]
        )
    assert [result.failures for result in results] == [3, 2]


def test_mart_coverage_reuses_key_check_shuffle(spark, frame):
    extra_ids_by_mart = {
        "customer_rfm": ["only rfm", "only rfm", None],
        "customer_churn_risk": ["only churn", "no buyer"],
        "customer_ltv": ["no buyer", None],
    }
    shared_ids = [*map(filler, range(ROWS))]
    marts = {
        mart: frame("customer_unique_id string", *zip(shared_ids + extra_ids))
        for mart, extra_ids in extra_ids_by_mart.items()
    }
    suite = [
        check
        for check in get_runnable_checks(marts, marts)
        if check.name in ("unique", "mart_coverage")
    ]
    with shuffles_less_than(spark, 3.5 * SINGLE_PASS_BYTES):
        results = run_checks(suite, marts)
    assert [result.failures for result in results] == [1, 0, 0, 4]
