"""Partition sizing for the target data volume."""

from __future__ import annotations

import pytest

from fundlens.session import MAX_SHUFFLE_PARTITIONS, PARTITION_BYTES, sizing_conf


def test_small_input_gets_two_partitions_per_core():
    conf = sizing_conf(10 * 2**20, 8)
    assert conf["spark.sql.shuffle.partitions"] == "16"
    assert conf["spark.sql.files.maxPartitionBytes"] == str(PARTITION_BYTES)


def test_large_input_is_split_by_size_up_to_the_cap():
    assert sizing_conf(1000 * PARTITION_BYTES + 1, 100)["spark.sql.shuffle.partitions"] == "1001"
    assert sizing_conf(100 * 2**40, 8000)["spark.sql.shuffle.partitions"] == str(MAX_SHUFFLE_PARTITIONS)
    assert sizing_conf(100 * 2**40, 80_000)["spark.sql.shuffle.partitions"] == "160000"


def test_sizing_rejects_nonsense():
    with pytest.raises(ValueError):
        sizing_conf(-1, 8)
    with pytest.raises(ValueError):
        sizing_conf(1, 0)
