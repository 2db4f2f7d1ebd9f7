import numpy as np
import pyarrow as pa

from tagshelf.llm.arrays import (
    pack_binary,
    concat_ranges,
    find_run_offsets,
    split_by_weight,
    hash_spans,
    unpack_binary,
)
from tagshelf.llm.prefix_sums import with_prefix_sums
from tests.support import collect_sorted_rows


def hash_values(values):
    data, offsets = unpack_binary(pa.array(values, pa.binary()))
    return hash_spans(data, offsets[:-1], offsets[1:]).tolist()


def test_ragged_array_helpers():
    assert concat_ranges(np.array([5, 9, 1]), np.array([2, 0, 3])).tolist() == [
        5,
        6,
        1,
        2,
        3,
    ]
    assert find_run_offsets(np.array([7, 7, 8, 7])).tolist() == [0, 2, 3, 4]
    assert find_run_offsets(np.array([])).tolist() == [0]
    assert split_by_weight(np.array([4, 4, 4, 30, 1]), 10).tolist() == [0, 3, 4, 5]


def test_unpack_binary_handles_sliced_arrays():
    blobs = pack_binary(np.arange(6, dtype=np.uint32), np.array([0, 2, 2, 5, 6]))
    values, offsets = unpack_binary(blobs.slice(1, 2), np.uint32)
    assert (values.tolist(), offsets.tolist()) == ([2, 3, 4], [0, 0, 3])


def test_span_hashes_are_distinct_and_position_independent():
    thue_morse = bytes(97 + i.bit_count() % 2 for i in range(1 << 14))
    values = [
        b"",
        b"\0",
        b"\0" * 8,
        b"\0" * 9,
        b"a",
        b"a\0",
        b"12345678abcdefgh",
        b"abcdefgh12345678",
    ]
    values += [thue_morse, thue_morse.translate(bytes.maketrans(b"ab", b"ba"))]
    assert len(set(hash_values(values))) == len(values)
    assert hash_values(values) == hash_values(values[::-1])[::-1]


def test_prefix_sums_span_range_partitions_and_reset_per_group(spark):
    df = spark.range(900).selectExpr(
        "if(id < 800, 0, id % 7) AS team", "-id AS turn", "id % 5 AS points"
    )
    expected, totals = [], {}
    for team, turn, points in collect_sorted_rows(df):
        expected.append((team, turn, totals.setdefault(team, 0)))
        totals[team] += points
    assert (
        collect_sorted_rows(
            with_prefix_sums(df, ["team"], ["turn"], "points"),
            "team",
            "turn",
            "points_before",
        )
        == expected
    )
