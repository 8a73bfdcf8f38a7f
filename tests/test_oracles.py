"""Every query that has a reference SQL statement equals it on the shared tables."""

import os

import pytest

from reelwork.operators import messages
from reelwork.plans import frames
from tests.sqlcheck import compare, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_estimates_within_five_percent(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    got, want = compare(frames.approx_distinct_message_keys(spark, folder), duck(folder), messages.APPROX_DISTINCT_MESSAGE_KEYS_SQL)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:2] == w[:2]
        assert abs(g[2] - w[2]) <= 0.05 * w[2] and abs(g[3] - w[3]) <= 0.05 * w[3]
