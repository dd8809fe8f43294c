"""Tests that filtering by packed ID sets returns the same rows as a join."""

from collections import Counter

import pytest

from tests.support import assert_same_rows, make_df, spark_conf
from wattledger.operators.id_sets import fetch_rows_by_id, with_ids, without_ids
from wattledger.session import BROADCAST_BYTES_CONF

IDS = [
    -(2**63),
    -4097,
    -4096,
    -65,
    -64,
    -1,
    0,
    1,
    31,
    32,
    63,
    63,
    64,
    4095,
    4096,
    2**63 - 1,
    None,
]


@pytest.mark.parametrize(
    "limit", [0, 1000, 100_000], ids=["none fit", "the shared ids fit", "all fit"]
)
def test_id_filters_are_exact_regardless_of_broadcast_threshold(spark, limit):
    shared_ids = [-(2**63), -4096, -1, 31, 63, 4096, 2**63 - 1]
    df = make_df(spark, [{"id": n} for n in IDS])
    ids_df = make_df(
        spark, [{"id": n} for n in [*shared_ids, 63, None, *range(10**4, 10**6, 10**4)]]
    )
    with spark_conf(spark, {BROADCAST_BYTES_CONF: limit}):
        matched, unmatched = (
            Counter(row.id for row in filter_fn(df, ids_df).collect())
            for filter_fn in (with_ids, without_ids)
        )
    assert matched == Counter(n for n in IDS if n in shared_ids)
    assert matched + unmatched == Counter(IDS)


@pytest.mark.parametrize("ids", [[1, 2, 3], [1, 2, 2], [None, 2, 2]])
def test_fetch_rows_by_id_handles_duplicate_and_null_ids(spark, ids):
    df = make_df(spark, [{"id": n, "place": index} for index, n in enumerate(ids)])
    selected_df = df.where("place < 2")
    assert_same_rows(fetch_rows_by_id(selected_df, df), selected_df)
