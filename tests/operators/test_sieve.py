from unittest.mock import patch

import pytest

from patronage.operators.sieve import WORDS, matching, sieve
from tests.comparing import assert_same_rows


@pytest.mark.parametrize("words", [1, WORDS], ids=["crowded", "roomy"])
@pytest.mark.parametrize("key_type", ["int", "bigint"])
def test_prefilter_has_no_false_negatives_and_preserves_all_rows(
    frame, words, key_type
):
    probe_keys = [None, *range(300)] * 2
    build_keys = [None, *range(0, 600, 3)] * 2
    probe_df = frame("key int", *zip(probe_keys))
    build_df = frame(f"key {key_type}", *zip(build_keys))
    with patch("patronage.operators.sieve.WORDS", words):
        unmatched_df, candidates_df = sieve(probe_df, build_df, ["key"])
        assert_same_rows(unmatched_df.union(candidates_df), zip(probe_keys))
        assert_same_rows(
            matching(probe_df, build_df, ["key"]),
            [(key,) for key in probe_keys if key in build_keys],
        )
