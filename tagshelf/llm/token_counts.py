"""Per-field and per-section token counts that sum to the document's token count.

Tokenizing each part separately would give a different total, because a token can span the boundary between parts.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagshelf.llm.arrays import lengths_to_offsets, concat_ranges, find_run_offsets
from tagshelf.llm.corpus import decodable
from tagshelf.llm.tasks import ColumnBatch, get_field_ddl, map_batches, slice_batches
from tagshelf.llm.tokenization import broadcast_vocabulary, get_span_encoder

ATTRIBUTION_RULES = ("largest", "first", "last")


def count_section_tokens(
    docs_df: DataFrame,
    rank_file: str,
    sections: Column | None = None,
    rule: str = "largest",
) -> DataFrame:
    """Tokenize each full text once and attribute its tokens to sections by character offset.

    Null text is treated as empty, and a text with no sections is treated as one unnamed section. Rows are counted
    independently regardless of their ID, and other columns are ignored.

    Args:
        rank_file: Path to a tiktoken vocabulary.
        sections: An array of structs with ``name``, ``start`` and ``end``, giving sorted, non-overlapping, half-open
            spans of code points. Spans are clipped to the text, and a null bound means the start or end of the text.
            Defaults to one section per line, including its trailing newline.
        rule: Which section a token is attributed to when it spans several: the one with the ``largest`` character
            overlap (ties go to the earlier section), the ``first``, or the ``last``.

    Returns:
        One row per section with ``doc_id``, ``section_no``, ``section``, ``start``, ``end``, ``n_tokens``,
        ``crossing_tokens`` (how many of ``n_tokens`` extend outside the section) and ``doc_tokens`` (the document
        total). Tokens that overlap no section are counted only in ``doc_tokens``.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"the rule must be one of {ATTRIBUTION_RULES}")
    columns = [F.col("doc_id"), decodable().alias("text")]
    if sections is not None:
        spans = F.transform(
            sections, lambda span: F.struct(span["name"], span["start"], span["end"])
        )
        default_spans = F.expr(
            "array(named_struct('name', NULL, 'start', NULL, 'end', NULL))"
        )
        spans = spans.cast("array<struct<name string, start long, end long>>")
        columns.append(
            F.when(F.array_size(sections) > 0, spans)
            .otherwise(default_spans)
            .alias("sections")
        )
    counts_ddl = (
        "start long, end long, n_tokens long, crossing_tokens long, doc_tokens long"
    )
    return map_batches(
        docs_df.select(*columns),
        partial(
            _count_batch_tokens,
            vocabulary=broadcast_vocabulary(docs_df.sparkSession, rank_file),
            rule=rule,
        ),
        f"{get_field_ddl(docs_df, 'doc_id')}, section_no long, section string, {counts_ddl}",
    )


def count_field_tokens(
    df: DataFrame,
    rank_file: str,
    fields: Sequence[str],
    separator: str = "\n",
    rule: str = "largest",
) -> DataFrame:
    """Concatenate text columns and run ``count_section_tokens`` on the result. Separators belong to no field."""
    sections, start = [], F.lit(0)
    for field in fields:
        end = start + F.char_length(decodable(field))
        sections.append(
            F.struct(F.lit(field).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    text = F.concat_ws(separator, *map(decodable, fields))
    docs_df = df.select(
        "doc_id", text.alias("text"), F.array(*sections).alias("sections")
    )
    return count_section_tokens(docs_df, rank_file, F.col("sections"), rule)


def _count_batch_tokens(
    batches: Iterator[pa.RecordBatch], vocabulary: Broadcast, rule: str
) -> Iterator[ColumnBatch]:
    for batch in slice_batches(batches, "text"):
        text_lengths = pc.utf8_length(batch["text"]).to_numpy()
        has_sections = "sections" in batch.schema.names
        section_counts, names, starts, ends = (
            _unpack_sections(batch["sections"])
            if has_sections
            else _build_line_sections(batch["text"])
        )
        doc_indices = np.repeat(np.arange(len(batch)), section_counts)
        starts = np.clip(starts, 0, text_lengths[doc_indices])
        ends = np.clip(ends, starts, text_lengths[doc_indices])

        token_starts, token_ends, doc_tokens = get_span_encoder(vocabulary.value).spans(
            batch["text"].to_pylist()
        )
        doc_offsets = lengths_to_offsets(text_lengths)[doc_indices]
        contained_counts, crossing_counts = _interval_join(
            token_starts, token_ends, starts + doc_offsets, ends + doc_offsets, rule
        )
        yield {
            "doc_id": batch["doc_id"].take(doc_indices),
            "section_no": concat_ranges(0, section_counts),
            "section": names,
            "start": starts,
            "end": ends,
            "n_tokens": contained_counts + crossing_counts,
            "crossing_tokens": crossing_counts,
            "doc_tokens": doc_tokens[doc_indices],
        }


def _unpack_sections(
    sections: pa.Array,
) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    names, starts, ends = sections.flatten().flatten()
    bounds = (
        starts.fill_null(0).to_numpy(),
        ends.fill_null(np.iinfo(np.int64).max).to_numpy(),
    )
    return sections.value_lengths().to_numpy(), names, *bounds


def _build_line_sections(
    texts: pa.Array,
) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    line_counts = lines.value_lengths().to_numpy()
    line_offsets = lengths_to_offsets(pc.utf8_length(lines.flatten()).to_numpy() + 1)
    doc_offsets = np.repeat(
        line_offsets[lengths_to_offsets(line_counts)[:-1]], line_counts
    )
    return (
        line_counts,
        pa.repeat("line", len(doc_offsets)),
        line_offsets[:-1] - doc_offsets,
        line_offsets[1:] - doc_offsets,
    )


def _interval_join(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    rule: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-section counts of fully contained tokens and of boundary-crossing tokens attributed by ``rule``."""
    if np.any(starts[1:] < ends[:-1]):
        raise ValueError("the sections of a text must be in order and must not overlap")
    first_token_idx = np.searchsorted(token_ends, starts, "right")
    overlap_counts = np.where(
        starts < ends, np.searchsorted(token_starts, ends) - first_token_idx, 0
    )
    section_idx = np.repeat(np.arange(len(starts)), overlap_counts)
    token_idx = concat_ranges(first_token_idx, overlap_counts)
    is_crossing = (token_starts[token_idx] < starts[section_idx]) | (
        token_ends[token_idx] > ends[section_idx]
    )
    section_idx = section_idx[is_crossing]
    token_idx = token_idx[is_crossing]

    overlap_chars = np.minimum(token_ends[token_idx], ends[section_idx]) - np.maximum(
        token_starts[token_idx], starts[section_idx]
    )
    order = np.lexsort(
        (
            {"largest": -overlap_chars, "first": section_idx, "last": -section_idx}[
                rule
            ],
            token_idx,
        )
    )
    assigned_sections = section_idx[order[find_run_offsets(token_idx[order])[:-1]]]
    return overlap_counts - np.bincount(
        section_idx, minlength=len(starts)
    ), np.bincount(assigned_sections, minlength=len(starts))
