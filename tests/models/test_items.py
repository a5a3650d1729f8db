from patronage.models.items import enrich_items
from patronage.models.marketplace import Marketplace
from patronage.operators import lookup
from tests.comparing import assert_same_rows


def test_bulk_enrichment_matches_default_when_lookups_exceed_broadcast_limit(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr(lookup, "BROADCAST_KEYS", 3)
    market = Marketplace.from_extract(spark, awkward)
    lookups = market.products, market.translations, market.sellers
    enriched_df = enrich_items(market.items, market.orders, *lookups, in_bulk=True)
    assert enriched_df.dtypes == market.enriched_items.dtypes
    assert_same_rows(
        enriched_df, [tuple(row) for row in market.enriched_items.collect()]
    )
