import logging

import numpy as np
import pytest

from clickmill.plans.estimates.queries import shopper_segments
from tests.support import assert_same_rows, connect_duckdb

PROFILES_SQL = """
    SELECT user_id, count(*) AS activity_count, avg((action_code = 2)::INT) AS purchase_share,
        avg((product_discount_pct + cart_discount_pct > 0)::INT) AS discount_share
    FROM activities GROUP BY ALL
"""


@pytest.mark.parametrize("store_name", ["medium_store", "odd_store"])
def test_assigns_all_shoppers_to_four_compact_clusters(
    spark, request, caplog, store_name
):
    caplog.set_level(logging.INFO, "clickmill")
    store = request.getfixturevalue(store_name)

    shoppers = shopper_segments(spark, store).toArrow()

    expected = connect_duckdb(store).sql(PROFILES_SQL).to_arrow_table()
    assert_same_rows(shoppers.drop_columns("segment"), expected)
    _, activity_counts, purchase_shares, discount_shares, segments = (
        column.to_numpy() for column in shoppers.columns
    )
    assert set(segments) == {0, 1, 2, 3}
    features = np.column_stack(
        [np.log(activity_counts), purchase_shares, discount_shares]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(4)]
    )
    nearest_centroid = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.55 * (features**2).sum()
    assert f"segment 3: {(segments == 3).sum()} shoppers" in caplog.text
