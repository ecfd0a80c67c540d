from __future__ import annotations

import pytest

from tickwise.plans import features, expected_sql
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["sf001", "odd", "sf01"])
def test_price_features_match_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(features.price_features(spark, base), expected_sql("price_features"), base)
