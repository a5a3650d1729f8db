from patronage.columns import CUSTOMER_UNIQUE_ID
from patronage.learning.complaints import (
    get_commented_reviews,
    count_complaints_by_tier,
)
from tests.comparing import assert_same_rows
from tests.extracts import make_source_df


def test_known_complaints_are_detected_and_counted_by_tier(spark, frame):
    # These review comments are synthetic. One complaint appears only at the end of a long comment.
    products = ["lid", "mug", "box", "pot"]
    review_data = [
        *(
            ("silent", "1", f"I ordered this. The {product} Was Cracked!")
            for product in products * 15
        ),
        *(
            ("active", "2", "i ordered this. " * 700 + "never arrived, never arrived")
            for _ in range(40)
        ),
        *(
            ("active", "5", f"I ordered this. The {product} was lovely")
            for product in products * 50
        ),
        ("active", "junk", "never arrived"),
        ("active", "1", None),
    ]
    reviews = [
        {"order_id": str(i), "review_score": score, "review_comment_message": comment}
        for i, (_, score, comment) in enumerate(review_data)
    ]
    orders = frame(
        f"order_id string, {CUSTOMER_UNIQUE_ID} string",
        *((str(i), row[0]) for i, row in enumerate(review_data)),
    )
    tiers = frame(
        f"{CUSTOMER_UNIQUE_ID} string, churn_risk_tier string",
        ("silent", "High"),
        ("active", "Low"),
    )
    complaint_counts = count_complaints_by_tier(
        get_commented_reviews(make_source_df(spark, "order_reviews", reviews)),
        orders,
        tiers,
    )
    assert_same_rows(
        complaint_counts.drop("lift"),
        [
            ("was cracked", "High", 60, 60, 1.0),
            ("was cracked", "Low", 0, 40, 0.0),
            ("never arrived", "High", 0, 60, 0.0),
            ("never arrived", "Low", 40, 40, 1.0),
        ],
    )
