"""Tests that packed values are routed to their groups and responses return in order, directly or via relays."""

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm import packed
from starloom.llm.corpus import store
from starloom.llm.packed import (
    PACKED,
    scatter,
    pack_local,
    map_groups,
    map_rows,
    pack,
    unpack,
)


def test_pack_round_trip_preserves_dtypes_and_values():
    arrays = [
        np.array([-1, 2**62]),
        np.zeros(0, np.uint16),
        np.array([True, False]),
        np.arange(9, dtype="f4")[::2],
    ]
    assert [(a.dtype, a.tolist()) for a in unpack(pack(*arrays))] == [
        (a.dtype, a.tolist()) for a in arrays
    ]


@pytest.mark.parametrize("fan_out", [1024, 4])
def test_scatter_gather_returns_global_count_for_each_value(
    spark, monkeypatch, fan_out
):
    monkeypatch.setattr(packed, "FAN_OUT", fan_out)
    rng = np.random.default_rng(1)
    values_by_origin = {
        origin**7 - 5: np.sort(rng.integers(300, size=3 + 20 * origin))
        for origin in range(30)
    }
    counts = np.bincount(np.concatenate(list(values_by_origin.values())))

    def send_requests(origin, values):
        rows = scatter("asked", origin, values // 10, values)
        assert len(rows) <= fan_out
        yield rows

    def count_values(group, asked):
        yield asked.answer(
            "counts", group, np.bincount(asked.arrays[0])[asked.arrays[0]]
        )

    def gather_responses(origin, own, counts):
        yield pa.record_batch(
            {"origin": [origin], "own": own.arrays, "counts": counts.arrays}
        )

    local_table = pa.Table.from_batches(
        pack_local("own", origin, values) for origin, values in values_by_origin.items()
    )
    blocks_df = spark.createDataFrame(local_table, PACKED)
    responses_df = store(
        map_groups(map_rows(blocks_df, send_requests), 30, count_values)
    )
    result = map_groups(
        blocks_df.union(responses_df),
        30,
        gather_responses,
        "origin bigint, own array<bigint>, counts array<bigint>",
    )
    expected = [
        (origin, values.tolist(), counts[values].tolist())
        for origin, values in values_by_origin.items()
    ]
    assert sorted(map(tuple, result.collect())) == expected
