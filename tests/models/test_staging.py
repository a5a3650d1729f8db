from decimal import Decimal

from patronage.models import staging
from patronage.sources.schemas import RAW_SCHEMAS
from tests.comparing import assert_same_rows
from tests.extracts import make_marketplace, make_purchase, make_valid_tables


def test_invalid_latest_review_does_not_fall_back_to_older_review(spark):
    latest_scores = {
        "good": "4",
        "junk": "junk",
        "too high": "9",
        "not whole": "4.0",
        None: "3",
    }
    reviews = [
        {
            "order_id": order_id,
            "review_score": score,
            "review_creation_date": f"2024-01-0{day} 00:00:00",
        }
        for order_id in latest_scores
        for day, score in [(1, "5"), (2, latest_scores[order_id])]
    ]
    staged_df = make_marketplace(spark, order_reviews=reviews).reviews
    assert_same_rows(staged_df.select("order_id", "review_score"), [("good", 4)])


def test_split_payments_do_not_duplicate_orders(spark):
    payments = [
        {
            "order_id": "o1",
            "payment_type": method,
            "payment_installments": installments,
            "payment_value": value,
        }
        for method, installments, value in [
            ("card", 3, 60),
            ("voucher", 1, 30),
            ("voucher", 1, 10),
            (None, None, 0),
        ]
    ]
    market = make_marketplace(
        spark,
        **make_valid_tables(make_purchase("o1", "A", "2024-01-01"))
        | {"order_payments": payments},
    )
    assert_same_rows(market.payments_summary, [("o1", 100, 2, 3)])
    assert market.paid_orders.count() == 1


def test_enrichment_keeps_items_with_unmatched_lookups_and_drops_items_without_orders(
    spark,
):
    tables = make_valid_tables(
        make_purchase(
            "o1", "A", "2024-01-01", "5", product_id="unknown", seller_id=None
        )
    )
    tables["order_items"].append({"order_id": "unknown", "product_id": "mug"})
    enriched_df = make_marketplace(spark, **tables).enriched_items
    assert_same_rows(
        enriched_df.select("order_id", "product_category_name_english", "seller_state"),
        [("o1", None, None)],
    )


def test_casts_string_source_columns(frame):
    schema = ", ".join(f"{name} string" for name in RAW_SCHEMAS["order_items"].names)
    items_df = staging.order_items(
        frame(schema, ("o1", "1", "mug", "potter", "2024-01-01 00:00:00", "1.005", "2"))
    )
    assert items_df.first().item_total == Decimal("3.01")
