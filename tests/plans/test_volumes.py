from patronage import Namespace
from patronage.plans import lineage
from patronage.plans.build import Checks, build_models
from tests.comparing import assert_same_rows
from tests.extracts import make_purchase, make_valid_tables, write_extract
from tests.volumes import SINGLE_PASS_BYTES, ROWS, filler, shuffles_less_than


def test_reviews_are_shuffled_once_for_marts_and_checks(spark, namespace, tmp_path):
    tables = make_valid_tables(
        *(
            make_purchase(
                f"o{n}", "A", "2024-06-01", review_score="4", review_id=filler(n)
            )
            for n in range(ROWS)
        )
    )
    source = Namespace.scratch(spark, "bronze").attach_extract(
        write_extract(tmp_path, **tables)
    )
    with shuffles_less_than(spark, 1.5 * SINGLE_PASS_BYTES):
        result = build_models(source, namespace, models=["customer_churn_risk"])
    assert {check.status for check in result.checks} == {"pass"}
    assert_same_rows(
        namespace.read("customer_churn_risk").select(
            "order_frequency", "avg_review_score"
        ),
        [(ROWS, 4.0)],
    )
    assert not spark.catalog.listTables(namespace.name, "scratch_*")


def test_initial_load_joins_products_and_sellers_without_shuffling_items(
    spark, namespace, tmp_path
):
    tables = make_valid_tables(
        *(make_purchase(filler(n), "A", "2024-06-01", "1") for n in range(ROWS))
    )
    source = Namespace.scratch(spark, "bronze").attach_extract(
        write_extract(tmp_path, **tables)
    )
    # The shuffle budget covers joining items to orders, then repartitioning the items by month.
    with shuffles_less_than(spark, 3.5 * SINGLE_PASS_BYTES):
        build_models(
            source, namespace, models=[lineage.ITEMS_MODEL], checks=Checks.SKIP
        )
    enriched_df = namespace.read(lineage.ITEMS_MODEL).select(
        "product_category_name_english", "seller_state"
    )
    assert_same_rows(enriched_df, [("kitchen", "XA")] * ROWS)
