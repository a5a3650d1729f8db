from patronage import Marketplace, Namespace
from patronage.models import staging
from patronage.quality.quarantine import quarantine_reviews, quarantine_sources
from tests.comparing import assert_same_rows


def test_quarantine_is_lossless_and_idempotent(spark, awkward, namespace):
    market = Marketplace.from_extract(spark, awkward)
    valid_dfs = {
        source: namespace.source(source)
        for source in quarantine_sources(market, namespace)
    }
    for source, valid_df in valid_dfs.items():
        quarantined_rows = (
            namespace.read(f"quarantine_{source}").drop("reason").collect()
        )
        assert quarantined_rows
        assert_same_rows(valid_df.collect() + quarantined_rows, market.source(source))
    second_pass_dfs = quarantine_sources(
        market.replacing(**valid_dfs), Namespace.scratch(spark, "again")
    )
    assert all(df.isEmpty() for df in second_pass_dfs.values())


def test_retained_reviews_match_staging(spark, awkward, namespace):
    market = Marketplace.from_extract(spark, awkward)
    quarantine_reviews(market.source("order_reviews"), namespace)
    retained_df = namespace.read("kept_reviews")
    quarantined_df = namespace.read("quarantine_reviews")
    assert_same_rows(
        staging.parse_reviews(retained_df).select(*market.reviews.columns),
        market.reviews,
    )
    assert_same_rows(
        retained_df.union(quarantined_df.drop("reason")), market.source("order_reviews")
    )
