"""Test the driver memory requirements of the operations log."""

from math import log10

import pytest
from skyledger.session import BROADCAST_ROWS, small_broadcasts
from tests.building import flight

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "given, inside", [("-1", "-1"), ("2k", "2048"), ("1GB", "262144")]
)
def test_broadcast_limits_never_increase_and_are_restored_after_failure(
    spark, given, inside
):
    spark.conf.set(BROADCAST_THRESHOLD_KEY, given)
    with pytest.raises(KeyError), small_broadcasts(spark):
        assert (
            spark.conf.get(BROADCAST_THRESHOLD_KEY),
            spark.conf.get(BROADCAST_ROWS),
        ) == (inside, "0")
        raise KeyError
    assert spark.conf.get(BROADCAST_THRESHOLD_KEY) == given
