"""Corpus-wide deduplication of line runs, using content-defined chunking and word-count windows."""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagshelf.llm.arrays import (
    HASH_MULTIPLIER,
    mix64,
    lengths_to_offsets,
    split_by_weight,
    hash_spans,
    unpack_binary,
    find_word_spans,
)
from tagshelf.llm.corpus import (
    checkpoint_and_clean_shuffle,
    document_key,
    join_by_document,
    join_group_aggregates,
    key_by_document,
    null_to_empty,
)
from tagshelf.llm.tasks import ColumnBatch, get_field_ddl, map_batches, slice_batches

_HASH_MULTIPLIER_INVERSE = np.uint64(pow(int(HASH_MULTIPLIER), -1, 2**64))


def remove_repeated_chunks(
    docs: DataFrame,
    window: int = 2,
    radius: int = 1,
    min_lines: int = 2,
    min_bytes: int = 32,
    paragraph_words: int | None = 50,
) -> DataFrame:
    """Remove chunks of lines that already occur earlier in the corpus, ordered by id and then by position.

    A rolling hash is computed over ``window`` line hashes, and a chunk ends where it is a local minimum within
    ``radius`` lines on either side. Chunks therefore average ``2 * radius + 1`` lines, and a passage is split at the
    same boundaries wherever it appears. Chunks with equal hashes are compared byte by byte, and the first occurrence
    is kept. Chunks with fewer than ``min_lines`` non-empty lines or ``min_bytes`` bytes are always kept.

    The chunks at the edges of a passage depend on the surrounding lines, and a short passage has only edge chunks. To
    handle this, the shortest runs with ``paragraph_words`` words that start or end at each line are also treated as
    chunks; pass None to disable this. These cover every repeated run of whole lines with that many words, regardless
    of its line count. Consecutive lines without words count as a single line for this purpose.

    Overlapping removed chunks are counted as one. The first occurrence of a line is never removed.

    Returns every row with its updated ``text``, plus ``removed_chunks`` and ``removed_lines``, which overwrite any
    existing columns with those names. Null and empty texts are unchanged, and a text with all lines removed becomes
    empty. Null ids sort last. Rows with the same id and text are treated as one document and get the same result.
    """
    texts = docs.select(document_key(), null_to_empty().alias("text"))
    thresholds = {
        "min_lines": min_lines,
        "min_bytes": min_bytes,
        "paragraph_words": paragraph_words,
    }
    chunks = map_batches(
        _ensure_trailing_newline(texts),
        partial(_find_chunks, window=window, radius=radius, **thresholds),
        f"{get_field_ddl(texts, 'doc')}, first int, last int, hash long",
    )
    return _remove_chunks(
        docs, find_duplicate_chunks(texts, checkpoint_and_clean_shuffle(chunks))
    )


def find_duplicate_chunks(texts: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return, per ``doc``, the number of ``chunks`` that duplicate earlier content and their line indices (``places``).

    Hashes are only used to select candidates. Candidates are then grouped by their actual bytes, and map-side
    aggregation reduces each group to one row per task, so very frequent chunks do not cause skew. Chunks may overlap.
    """
    candidates = join_group_aggregates(
        chunks, "hash", F.count("*").alias("copies"), having="copies > 1"
    )
    # Pack each span into a long: array_except uses hashing for numeric arrays but is quadratic for struct arrays.
    # The low 32 bits hold last - first, because the JVM hashes a long by XORing its halves and similar halves collide.
    spans = F.expr("collect_set(shiftleft(bigint(first), 32) + last - first) AS spans")
    candidates = checkpoint_and_clean_shuffle(candidates.groupBy("doc").agg(spans))
    chunk_contents = map_batches(
        join_by_document(_ensure_trailing_newline(texts), candidates),
        _extract_chunk_bytes,
        f"{get_field_ddl(texts, 'doc')}, span long, content binary",
    )
    first_occurrences = (
        chunk_contents.groupBy("content")
        .agg(F.expr("min(struct(doc, span)) AS first"))
        .groupBy("first.doc")
        .agg(F.expr("collect_list(first.span) AS firsts"))
    )
    doc_spans = candidates.join(first_occurrences, "doc", "left").withColumn(
        "firsts", F.expr("nvl(firsts, array())")
    )
    return checkpoint_and_clean_shuffle(
        _collect_lines_to_remove(doc_spans.filter("size(spans) > size(firsts)"))
    )


def _collect_lines_to_remove(doc_spans: DataFrame) -> DataFrame:
    """Return the line indices (``places``) and merged count (``chunks``) of the ``spans`` not in ``firsts``."""
    duplicate_spans = doc_spans.selectExpr(
        "doc", "array_except(spans, firsts) AS later"
    ).selectExpr(
        "doc",
        "sort_array(transform(later, span -> int(shiftright(span, 32)))) AS starts",
        f"sort_array(transform(later, span -> int(shiftright(span, 32) + span % {2**32}))) AS ends",
    )
    # Merge overlapping spans first so that each line is listed only once.
    merged_spans = duplicate_spans.selectExpr(
        "doc",
        "filter(starts, (line, i) -> i = 0 OR line > get(ends, i - 1)) AS opens",
        "filter(ends, (line, i) -> i = size(ends) - 1 OR line < get(starts, i + 1)) AS closes",
    )
    line_indices_sql = (
        "flatten(zip_with(opens, closes, (top, bottom) -> sequence(top, bottom)))"
    )
    return merged_spans.selectExpr(
        "doc", "size(opens) AS chunks", f"{line_indices_sql} AS places"
    )


def _remove_chunks(docs: DataFrame, lines_to_remove: DataFrame) -> DataFrame:
    remaining_lines_sql = "transform(array_except(sequence(0, size(lines) - 1), places), line -> lines[line])"
    deduplicated_text_sql = _bind_lines_sql(
        "row.text", rf"array_join({remaining_lines_sql}, '\n')"
    )
    updated_row = (
        F.col("row")
        .withField(
            "text", F.expr(f"if(places IS NULL, row.text, {deduplicated_text_sql})")
        )
        .withField("removed_chunks", F.expr("nvl(chunks, 0L)"))
        .withField("removed_lines", F.expr("nvl(array_size(places), 0L)"))
    )
    return (
        join_by_document(key_by_document(docs), lines_to_remove, "left")
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def _bind_lines_sql(text_col: str, expression: str) -> str:
    """Return SQL that evaluates ``expression`` with ``lines`` bound to the text's lines, splitting it only once."""
    return rf"transform(array(split({text_col}, '\n')), lines -> {expression})[0]"


def _ensure_trailing_newline(texts: DataFrame) -> DataFrame:
    """Append a newline to each text so that every line, including the last, is newline-terminated."""
    return texts.withColumn("text", F.concat("text", F.lit("\n")))


def _split_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bytes of newline-terminated texts, the byte offsets of lines, and the line offsets of texts."""
    data, text_offsets = unpack_binary(texts)
    line_offsets = np.append(0, np.flatnonzero(data == ord("\n")) + 1)
    return data, line_offsets, np.searchsorted(line_offsets, text_offsets)


def _extract_chunk_bytes(
    batches: Iterator[pa.RecordBatch], size: int = 1 << 22
) -> Iterator[ColumnBatch]:
    """Yield span contents in batches of about ``size`` bytes, since overlapping spans can exceed the text's size."""
    for batch in slice_batches(batches, "text"):
        data, line_offsets, doc_offsets = _split_lines(batch["text"])
        spans = batch["spans"].flatten().to_numpy()
        doc_indices = np.repeat(
            np.arange(len(batch)), batch["spans"].value_lengths().to_numpy()
        )
        first_line, extra_lines = np.divmod(spans, 2**32)
        starts, stops = (
            line_offsets[doc_offsets[doc_indices] + first_line],
            line_offsets[doc_offsets[doc_indices] + first_line + extra_lines + 1],
        )
        raw_bytes = data.tobytes()
        for low, high in pairwise(split_by_weight(stops - starts, size)):
            yield {
                "doc": batch["doc"].take(doc_indices[low:high]),
                "span": spans[low:high],
                "content": [
                    raw_bytes[start:stop]
                    for start, stop in zip(starts[low:high], stops[low:high])
                ],
            }


def _find_chunks(
    batches: Iterator[pa.RecordBatch],
    window: int,
    radius: int,
    min_lines: int,
    min_bytes: int,
    paragraph_words: int | None,
) -> Iterator[ColumnBatch]:
    """Yield the chunks eligible for removal. Every input line must be newline-terminated."""
    for batch in slice_batches(batches, "text"):
        data, line_offsets, doc_offsets = _split_lines(batch["text"])
        doc_indices = np.repeat(np.arange(len(batch)), np.diff(doc_offsets))
        lines_before = np.arange(len(doc_indices)) - doc_offsets[doc_indices]
        lines_after = doc_offsets[doc_indices + 1] - np.arange(len(doc_indices)) - 1

        line_hashes = hash_spans(data, line_offsets[:-1], line_offsets[1:])
        is_chunk_end = _find_chunk_boundaries(
            line_hashes, lines_before, lines_after, window, radius
        )
        chunk_offsets = np.append(0, np.flatnonzero(is_chunk_end) + 1)
        non_empty_counts = np.diff(
            lengths_to_offsets(np.diff(line_offsets) > 1)[chunk_offsets]
        )
        is_eligible = (non_empty_counts >= min_lines) & (
            np.diff(line_offsets[chunk_offsets]) > min_bytes
        )
        starts = chunk_offsets[:-1][is_eligible]
        stops = chunk_offsets[1:][is_eligible]
        if paragraph_words is not None:
            word_counts = np.diff(
                np.searchsorted(find_word_spans(data)[0], line_offsets)
            )
            starts, stops = np.hstack(
                [
                    (starts, stops),
                    _find_shortest_runs(word_counts, doc_indices, paragraph_words),
                ]
            )
            # Deduplicate spans: a chunk emitted twice would match its own hash and have its bytes fetched needlessly.
            starts, stops = np.divmod(
                np.unique(starts * len(line_offsets) + stops), len(line_offsets)
            )
        yield {
            "doc": batch["doc"].take(doc_indices[starts]),
            "first": lines_before[starts],
            "last": lines_before[stops - 1],
            "hash": _hash_line_runs(line_hashes, starts, stops).view(np.int64),
        }


def _find_shortest_runs(
    word_counts: np.ndarray, doc_indices: np.ndarray, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bounds of the shortest runs within a text with ``min_words`` words that start or end at each line.

    Forward runs alone would miss the last lines of a passage. Consecutive lines without words are collapsed;
    otherwise a long gap would be included in as many runs as it has lines.
    """
    in_gap = (
        (word_counts[1:] == 0)
        & (word_counts[:-1] == 0)
        & (doc_indices[1:] == doc_indices[:-1])
    )
    boundaries = np.flatnonzero(np.concatenate([[True], ~in_gap, [True]]))
    word_offsets = lengths_to_offsets(word_counts)[boundaries]
    indices = np.arange(len(boundaries) - 1)
    forward_stops = np.maximum(
        np.searchsorted(word_offsets, word_offsets[:-1] + min_words), indices + 1
    )
    backward_starts = np.minimum(
        np.searchsorted(word_offsets, word_offsets[1:] - min_words, "right") - 1,
        indices,
    )
    starts = np.append(indices, backward_starts)
    stops = np.append(forward_stops, indices + 1)
    in_bounds = (starts >= 0) & (stops < len(boundaries))
    starts = boundaries[starts[in_bounds]]
    stops = boundaries[stops[in_bounds]]
    in_same_doc = doc_indices[starts] == doc_indices[stops - 1]
    return starts[in_same_doc], stops[in_same_doc]


def _hash_line_runs(
    line_hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute a polynomial hash of each run's ``line_hashes``, using prefix sums for O(1) cost per run."""
    powers, inverse_powers = (
        np.cumprod(np.full(len(line_hashes), base))
        for base in (HASH_MULTIPLIER, _HASH_MULTIPLIER_INVERSE)
    )
    prefix_sums = np.append(np.uint64(0), np.cumsum(line_hashes * powers))
    return (prefix_sums[stops] - prefix_sums[starts]) * inverse_powers[starts]


def _find_chunk_boundaries(
    line_hashes: np.ndarray,
    lines_before: np.ndarray,
    lines_after: np.ndarray,
    window: int,
    radius: int,
) -> np.ndarray:
    """Return a mask of the lines that end a chunk, given the number of lines before and after each in its text."""
    rolling_hashes = line_hashes
    for distance in range(1, window):
        rolling_hashes = rolling_hashes * HASH_MULTIPLIER + np.roll(
            line_hashes, distance
        ) * (lines_before >= distance)
    rolling_hashes = mix64(rolling_hashes)
    is_local_min = (lines_before >= radius) & (lines_after > radius)
    for distance in range(1, radius + 1):
        is_local_min &= (rolling_hashes < np.roll(rolling_hashes, distance)) & (
            rolling_hashes <= np.roll(rolling_hashes, -distance)
        )
    return is_local_min | (lines_after == 0)
