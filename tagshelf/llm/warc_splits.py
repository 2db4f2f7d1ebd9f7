"""Split planning: assigns WARC files, and byte ranges of large files, to input partitions.

A payload may itself contain WARC records or gzip members, so scanning from the middle of a file cannot reliably find a
record boundary. Instead, each large file has a sidecar index, ``<name>.offsets``, that lists some record offsets
followed by the end of the file. Splits are planned from file sizes alone; each task then advances its bounds to the
next indexed offsets.
"""

import json
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

from tagshelf.llm.warc_format import CorruptArchiveError

OFFSETS_SUFFIX = ".offsets"

# Estimated cost of opening a file, expressed as the equivalent number of bytes read.
FILE_OPEN_COST_BYTES = 1 << 20


class RecordBoundary(NamedTuple):
    """A byte offset between two records, with the number of records that precede it."""

    offset: int
    records_before: int


class FileSplit(NamedTuple):
    """A byte range within a file whose total size is ``file_bytes``."""

    path: str
    start: int
    stop: int
    file_bytes: int

    @property
    def size(self) -> int:
        return self.stop - self.start

    def locate(self, index_json: bytes) -> tuple[int, int]:
        """Return the offset of this split's first record and its record count, given the offset index contents."""
        boundaries = [RecordBoundary(*entry) for entry in json.loads(index_json)]
        if boundaries[-1].offset != self.file_bytes:
            raise CorruptArchiveError(
                f"the file has {self.file_bytes} bytes, but was written with {boundaries[-1].offset}"
            )
        first, last = (
            boundaries[bisect_left(boundaries, RecordBoundary(offset, 0))]
            for offset in (self.start, self.stop)
        )
        return first.offset, last.records_before - first.records_before


def encode_offsets(boundaries: Sequence[RecordBoundary]) -> bytes:
    return json.dumps(boundaries).encode()


def plan_splits(
    archive_paths: Sequence[str], file_sizes: Mapping[str, int], partition_bytes: int
) -> list[list[FileSplit]]:
    """Pack splits into partitions of about ``partition_bytes``, largest first.

    ``file_sizes`` must cover all files, including offset indexes.
    """

    def split_file(path: str) -> Iterator[FileSplit]:
        size = file_sizes[path]
        num_splits = (
            max(-(-size // partition_bytes), 1)
            if path + OFFSETS_SUFFIX in file_sizes
            else 1
        )
        for start, stop in pairwise(
            size * i // num_splits for i in range(num_splits + 1)
        ):
            yield FileSplit(path, start, stop, size)

    partitions, current_bytes = [[]], 0
    for split in sorted(
        (split for path in archive_paths for split in split_file(path)),
        key=lambda s: (-s.size, s),
    ):
        if current_bytes and current_bytes + split.size > partition_bytes:
            partitions.append([])
            current_bytes = 0
        partitions[-1].append(split)
        current_bytes += split.size + FILE_OPEN_COST_BYTES
    return partitions
