"""Builders for small marketplace test datasets. All customers, locations and reviews are synthetic."""

import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from patronage import Marketplace
from patronage.sources.extract import extract_path
from patronage.sources.schemas import EXTRACT_SCHEMAS

Rows = Sequence[dict]

# Strings that differ only in case, whitespace or Unicode normalization form, sort differently in UTF-16, or have
# special meaning in SQL or CSV.
EDGE_CASE_STRINGS = (
    *(
        "",
        " ",
        "a",
        "A",
        "a ",
        "café",
        "cafe\u0301",
        "\U0001f600",
        "\uffee",
        "NULL",
        "#1",
    ),
    *(
        "it's",
        'say "hi"',
        "back\\",
        "a,b",
        "two\nlines",
        "cr\rlf\r\nend",
        "${spark.app.name}",
    ),
)


def make_source_table(source: str, rows: Rows) -> pa.Table:
    """Build an Arrow table with the source's schema. Omitted columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(EXTRACT_SCHEMAS[source]))


def make_source_df(spark: SparkSession, source: str, rows: Rows) -> DataFrame:
    return spark.createDataFrame(
        make_source_table(source, rows), EXTRACT_SCHEMAS[source]
    )


def make_marketplace(spark: SparkSession, **tables: Rows) -> Marketplace:
    """Build an in-memory marketplace. Omitted sources are empty."""
    return Marketplace(
        lambda source: make_source_df(spark, source, tables.get(source, ()))
    )


def write_extract(folder: Path, **tables: Rows) -> str:
    """Write a Parquet extract and return its path. Omitted sources are empty."""
    folder.mkdir(exist_ok=True)
    for source in EXTRACT_SCHEMAS:
        pq.write_table(
            make_source_table(source, tables.get(source, ())),
            extract_path(str(folder), source),
        )
    return str(folder)


def make_purchase(
    order_id: str,
    customer: str | None,
    time: str | None,
    amount: str | None = None,
    **overrides,
) -> dict:
    """Build a row that can be used as an order, customer and payment record."""
    purchased_at = time and datetime.fromisoformat(time)
    return {
        "order_id": order_id,
        "customer_id": f"checkout-{order_id}",
        "customer_unique_id": customer,
        "order_status": "delivered",
        "order_purchase_timestamp": purchased_at,
        "arrived_at": purchased_at or datetime(2024, 1, 1),
        "payment_value": amount and Decimal(amount),
        **overrides,
    }


def make_valid_tables(*purchases: dict) -> dict[str, Rows]:
    """Build valid source tables from purchases. Each paid purchase gets one item priced at its payment value."""
    item_defaults = {
        "order_item_id": 1,
        "product_id": "mug",
        "seller_id": "potter",
        "freight_value": Decimal(0),
    }
    paid_purchases = [row for row in purchases if row["payment_value"] is not None]
    return {
        "customers": purchases,
        "orders": purchases,
        "order_payments": paid_purchases,
        "order_items": [
            {**item_defaults, **row, "price": row["payment_value"]}
            for row in paid_purchases
        ],
        "order_reviews": [row for row in purchases if row.get("review_score")],
        "products": [{"product_id": "mug", "product_category_name": "cozinha"}],
        "sellers": [{"seller_id": "potter", "seller_state": "XA"}],
        "geolocation": [
            {
                "geolocation_zip_code_prefix": "01037",
                "geolocation_lat": -23.5,
                "geolocation_lng": -46.5,
            }
        ],
        "category_translation": [
            {
                "product_category_name": "cozinha",
                "product_category_name_english": "kitchen",
            }
        ],
    }


def make_edge_case_tables(seed: int = 1, order_count: int = 360) -> dict[str, Rows]:
    """Generate tables with nulls, duplicates, orphans, ties, extreme values and skew (a third of rows on one key)."""
    rng = random.Random(seed)

    def make_ids(prefix: str, size: int) -> list[str]:
        return [f"{prefix}{i}" for i in range(size - len(EDGE_CASE_STRINGS))] + list(
            EDGE_CASE_STRINGS
        )

    def choose_or_null(*values):
        return None if rng.random() < 0.06 else rng.choice(values)

    def sample_skewed_key(keys: list[str]) -> str | None:
        return keys[0] if rng.random() < 1 / 3 else choose_or_null(*keys, "unknown")

    def sample_timestamp() -> datetime:
        if rng.random() < 0.7:
            return datetime(2023, 1, 1) + timedelta(
                minutes=rng.randrange(730 * 24 * 60)
            )
        boundary = rng.choice(
            [datetime(2024, 1, 1), datetime(2024, 7, 1), datetime(2024, 3, 10, 2, 30)]
        )
        days = rng.choice([0, 0, -1, -30, -90, -91, -180, -181, 180])
        return boundary + timedelta(days=days, microseconds=rng.choice([0, 0, -1]))

    def add_random_offset(
        start: datetime | None, *day_offsets: float
    ) -> datetime | None:
        return choose_or_null(
            *(
                (start or sample_timestamp()) + timedelta(days=offset)
                for offset in day_offsets
            )
        )

    def sample_amount() -> Decimal | None:
        return choose_or_null(
            *map(
                Decimal,
                [
                    "0",
                    "0.01",
                    "0.02",
                    "10",
                    "10",
                    "10.01",
                    "20",
                    "35.50",
                    "-10",
                    "99999999.99",
                ],
            )
        )

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rng.sample(rows + rows[::9], len(rows + rows[::9]))

    order_ids = make_ids("o", order_count)
    customer_ids = make_ids("c", order_count)
    customer_unique_ids = make_ids("p", order_count // 3)
    product_ids = make_ids("k", 45)
    seller_ids = make_ids("s", 25)
    zip_prefixes = ["01037", "1037", "99999", "50000", ""]
    states = ["XA", "XA", "xa", "XB", ""]
    cities = ["São Bento", "sao  bento ", "SÃO\tBENTO", "Vila Nova", " ", "", "İzmir"]
    categories = ["cama", "Cama", "mesa", "banho", "jardim", "a|b", ""]
    weights = [0, -5, 300, 2**31 - 1]

    def make_customer(customer_id: str) -> dict:
        return {
            "customer_id": customer_id,
            "customer_unique_id": sample_skewed_key(customer_unique_ids),
            "customer_zip_code_prefix": choose_or_null(*zip_prefixes, "12345"),
            "customer_city": choose_or_null(*cities),
            "customer_state": choose_or_null(*states),
        }

    def make_order(order_id: str, customer_id: str) -> dict:
        purchased_at = choose_or_null(sample_timestamp())
        return {
            "order_id": order_id,
            "customer_id": (
                customer_id if rng.random() < 0.9 else sample_skewed_key(customer_ids)
            ),
            "order_status": choose_or_null(
                *["delivered"] * 8, "shipped", "canceled", "unavailable", "Canceled", ""
            ),
            "order_purchase_timestamp": purchased_at,
            "order_approved_at": add_random_offset(purchased_at, 0, 0.5, -1),
            "order_delivered_carrier_date": add_random_offset(purchased_at, 0.25, 2),
            "order_delivered_customer_date": add_random_offset(
                purchased_at, -1, 0, 5, 10, 10.001, 13, 14, 17, 18
            ),
            "order_estimated_delivery_date": add_random_offset(purchased_at, 10),
            "arrived_at": add_random_offset(purchased_at, 0, 0, 0, 7, 7.001, 20, 60, -1)
            or sample_timestamp(),
        }

    def make_item() -> dict:
        return {
            "order_id": sample_skewed_key(order_ids),
            "order_item_id": choose_or_null(1, 1, 2, 3, -1, 2**63 - 1),
            "product_id": sample_skewed_key(product_ids),
            "seller_id": sample_skewed_key(seller_ids),
            "shipping_limit_date": choose_or_null(sample_timestamp()),
            "price": sample_amount(),
            "freight_value": sample_amount(),
        }

    def make_payment() -> dict:
        return {
            "order_id": sample_skewed_key(order_ids),
            "payment_sequential": choose_or_null(1, 2),
            "payment_type": choose_or_null("voucher", "VOUCHER", "credit_card", ""),
            "payment_installments": choose_or_null(0, 1, 12, 2**31 - 1),
            "payment_value": sample_amount(),
        }

    orders = [make_order(*ids) for ids in zip(order_ids, customer_ids, strict=True)]
    delivery_dates = {
        row["order_id"]: row["order_delivered_customer_date"] for row in orders
    }

    def make_review() -> dict:
        order_id = sample_skewed_key(order_ids)
        created_at = f"{add_random_offset(delivery_dates.get(order_id), -1, 0, 3, 14, 14.001) or sample_timestamp():%Y-%m-%d %H:%M:%S}"
        invalid_timestamps = (
            "2024-02-30 00:00:00",
            "2024-01-01",
            "2024-01-01 24:00:00",
            f" {created_at}",
            f"{created_at}\n",
        )
        return {
            "review_id": choose_or_null(*make_ids("r", 40)),
            "order_id": order_id,
            "review_score": choose_or_null(
                *"1122345",
                "\t2 ",
                "+1",
                "03",
                "4.0",
                "-1",
                "9",
                "9" * 30,
                "٥",
                "great",
                "",
            ),
            "review_comment_title": choose_or_null(*EDGE_CASE_STRINGS),
            "review_comment_message": choose_or_null(
                *EDGE_CASE_STRINGS, "the lid was cracked, sadly", "lovely. " * 2000
            ),
            "review_creation_date": (
                created_at
                if rng.random() < 0.8
                else choose_or_null(*invalid_timestamps)
            ),
            "review_answer_timestamp": choose_or_null(
                created_at, "2024-08-01 10:00:00", *invalid_timestamps
            ),
        }

    def make_geolocation() -> dict:
        prefix = sample_skewed_key(zip_prefixes)
        return {
            "geolocation_zip_code_prefix": prefix,
            "geolocation_lat": (
                float("nan")
                if prefix == "99999"
                else choose_or_null(rng.uniform(-30, 0))
            ),
            "geolocation_lng": (
                float("inf")
                if prefix == "50000"
                else choose_or_null(rng.uniform(-60, 100))
            ),
            "geolocation_city": choose_or_null(*cities),
            "geolocation_state": choose_or_null(*states),
        }

    def make_edits(rows: list[dict]) -> list[dict]:
        edit_ids = rng.sample(range(-len(rows), len(rows)), len(rows))
        return add_duplicates(
            [
                {
                    **row,
                    "edit_id": edit_ids.pop(),
                    "edited_at": sample_timestamp(),
                    "arrived_at": sample_timestamp(),
                }
                for row in rows
            ]
        )

    return {
        "customers": [make_customer(customer_id) for customer_id in customer_ids],
        "orders": orders,
        "order_items": add_duplicates([make_item() for _ in range(2 * order_count)]),
        "order_payments": add_duplicates(
            [make_payment() for _ in range(2 * order_count)]
        ),
        "order_reviews": add_duplicates(
            [make_review() for _ in range(2 * order_count)]
        ),
        "products": [
            {
                "product_id": key,
                "product_category_name": choose_or_null(*categories),
                "product_weight_g": choose_or_null(*weights),
            }
            for key in product_ids
        ],
        "sellers": [
            {
                "seller_id": key,
                "seller_zip_code_prefix": choose_or_null(*zip_prefixes),
                "seller_state": choose_or_null(*states),
            }
            for key in seller_ids
        ],
        "geolocation": add_duplicates([make_geolocation() for _ in range(120)]),
        "category_translation": [
            {
                "product_category_name": name,
                "product_category_name_english": english_name,
            }
            for name, english_name in {
                "cama": 'bed, "soft"\n',
                "mesa": None,
                "banho": "",
                "": "unknown",
            }.items()
        ],
        "order_item_edits": make_edits(
            [
                {
                    **make_item(),
                    "order_id": sample_skewed_key(order_ids) or "new",
                    "order_item_id": rng.randint(1, 4),
                }
                for _ in range(200)
            ]
        ),
        "customer_edits": make_edits(
            [
                make_customer(rng.choice([*customer_ids[-50:], "unknown"]))
                for _ in range(60)
            ]
        ),
    }
