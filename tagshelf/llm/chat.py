"""Turning conversations into training text with a loss mask, a whole batch at a time."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagshelf.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    split_by_weight,
    unpack_binary,
)
from tagshelf.llm.corpus import (
    ROW_OVERHEAD_BYTES,
    checkpoint_and_clean_shuffle,
    decodable,
)
from tagshelf.llm.prefix_sums import with_prefix_sums
from tagshelf.llm.tasks import ColumnBatch, get_field_ddl, map_batches
from tagshelf.operators.joins import join_lookup
from tagshelf.sources.sizes import measure_size

_TURN_ORDER = ("unnumbered", "turn", "role", "text")
_FORMAT_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class ChatTemplate:
    """``begin``, and then for each turn ``turn_start``, its role, ``role_end``, its text and ``turn_end``.

    These markers and the ``reserved`` strings are the control strings. Where one occurs in a role or a text, a
    backslash is put after its first character; where it already has backslashes there, one more. So content can never
    pose as a marker, all other text stays as it is, and escaping can be undone.
    """

    begin: str = "<s>"
    turn_start: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<unk>",)

    def __post_init__(self) -> None:
        heads = {control[0] for control in self.controls}
        if (
            min(
                map(
                    len, (self.turn_start, self.role_end, self.turn_end, *self.controls)
                )
            )
            < 2
        ):
            raise ValueError("a control string needs at least two characters")
        if any(
            "\\" in control or heads & set(control[1:]) for control in self.controls
        ):
            raise ValueError(
                "a control string may hold no backslash, and no character with which one begins"
            )
        if any(one.startswith(other) for one, other in permutations(self.controls, 2)):
            raise ValueError("no control string may begin with another")

    @property
    def controls(self) -> list[str]:
        return [
            text
            for text in (
                self.begin,
                self.turn_start,
                self.role_end,
                self.turn_end,
                *self.reserved,
            )
            if text
        ]

    def escape(self, texts: pa.Array) -> pa.Array:
        for control in self.controls:
            pattern = rf"({re.escape(control[0])})(\\*{re.escape(control[1:])})"
            texts = pc.replace_substring_regex(texts, pattern, r"\1\\\2")
        return texts

    def unescape(self, text: str) -> str:
        for control in self.controls if "\\" in text else ():
            text = re.sub(
                rf"(?<={re.escape(control[0])})\\(?=\\*{re.escape(control[1:])})",
                "",
                text,
            )
        return text

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """The role and text of each turn in a formatted conversation, or in a part of one."""
        turns = (
            turn.removesuffix(self.turn_end).split(self.role_end)
            for turn in formatted.split(self.turn_start)[1:]
        )
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    loss_on_turn_end: bool = False,
    part_bytes: int = 4 << 20,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, ``n_turns``, ``formatted``, ``loss_spans`` and ``whole``. The spans are half-open,
    count code points, and hold the texts of ``loss_roles``, with their end markers if ``loss_on_turn_end``.

    A conversation is one ``whole`` row, with part 0, unless it outweighs ``part_bytes``. Then it is cut between turns,
    and its parts are to be joined in ascending order. A filter on ``whole`` spares the work for the other kind.

    Turns are ordered by number, null last, and on a tie by role and text. A null role or text is empty, rows with a
    null id are one conversation, repeated rows are repeated turns, and other columns are ignored.
    """
    rows = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.isnull("turn").alias("unnumbered"),
        "turn",
        decodable("role").alias("role"),
        decodable().alias("text"),
    )
    rows = rows.withColumn(
        "bytes",
        F.expr(f"{ROW_OVERHEAD_BYTES}L + octet_length(role) + octet_length(text)"),
    )
    in_order = F.sort_array(F.collect_list(F.struct(*_TURN_ORDER))).alias("turns")
    spans = "loss_spans array<struct<start long, end long>>"

    def assembled(parts: DataFrame, whole: bool) -> DataFrame:
        return map_batches(
            parts.groupBy("conversation.conv_id", "part").agg(
                in_order, F.sum("bytes").alias("bytes")
            ),
            partial(
                _format_batches,
                template=template,
                loss_roles=list(loss_roles),
                loss_on_turn_end=loss_on_turn_end,
            ),
            f"{get_field_ddl(turns, 'conv_id')}, part long, n_turns long, formatted string, {spans}",
        ).withColumn("whole", F.lit(whole))

    ordinary, cut = _split_long_conversations(rows, part_bytes)
    formatted = assembled(ordinary.withColumn("part", F.expr("0L")), whole=True)
    return (
        formatted if cut is None else formatted.unionByName(assembled(cut, whole=False))
    )


def _split_long_conversations(
    rows: DataFrame, part_bytes: int
) -> tuple[DataFrame, DataFrame | None]:
    """The turns of ordinary conversations, and those of overlong ones, if there are any, with their ``part``."""
    sizes = rows.groupBy("conversation").agg(F.sum("bytes").alias("total"))
    overlong = checkpoint_and_clean_shuffle(sizes.filter(F.col("total") > part_bytes))
    if not measure_size(overlong).rows:
        return rows, None
    rows = join_lookup(rows, overlong, ["conversation"], "left")
    cut = with_prefix_sums(
        rows.filter("total IS NOT NULL"), ["conversation"], _TURN_ORDER, "bytes"
    )
    return rows.filter("total IS NULL"), cut.withColumn(
        "part", F.expr(f"bytes_before div {part_bytes}")
    )


def _format_batches(
    batches: Iterator[pa.RecordBatch],
    template: ChatTemplate,
    loss_roles: list[str],
    loss_on_turn_end: bool,
) -> Iterator[ColumnBatch]:
    for batch in batches:
        for start, stop in pairwise(
            split_by_weight(batch["bytes"].to_numpy(), _FORMAT_BATCH_BYTES)
        ):
            yield _format_parts(
                batch.slice(start, stop - start), template, loss_roles, loss_on_turn_end
            )


def _format_parts(
    parts: pa.RecordBatch,
    template: ChatTemplate,
    loss_roles: list[str],
    loss_on_turn_end: bool,
) -> ColumnBatch:
    turns = parts["turns"].flatten()
    n_turns = parts["turns"].value_lengths().to_numpy()
    first_turns = lengths_to_offsets(n_turns)
    opens = np.zeros(len(turns), bool)
    opens[first_turns[:-1]] = parts["part"].to_numpy() == 0
    segments = [
        pc.if_else(opens, template.begin + template.turn_start, template.turn_start),
        template.escape(turns.field("role")),
        pa.repeat(template.role_end, len(turns)),
        template.escape(turns.field("text")),
        pa.repeat(template.turn_end, len(turns)),
    ]

    chars = np.column_stack(
        [pc.utf8_length(segment).to_numpy() for segment in segments]
    )
    turn_bounds = lengths_to_offsets(chars.sum(axis=1))
    turn_ends = turn_bounds[1:] - np.repeat(turn_bounds[first_turns[:-1]], n_turns)
    text_ends = turn_ends - chars[:, -1]
    trained = pc.is_in(turns.field("role"), pa.array(loss_roles, pa.string())).to_numpy(
        zero_copy_only=False
    )
    bounds = (text_ends - chars[:, -2])[trained], (
        turn_ends if loss_on_turn_end else text_ends
    )[trained]
    spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
    return {
        "conv_id": parts["conv_id"],
        "part": parts["part"],
        "n_turns": n_turns,
        "formatted": _interleave(segments, first_turns),
        "loss_spans": pa.ListArray.from_arrays(
            lengths_to_offsets(trained)[first_turns], spans
        ),
    }


def _interleave(segments: list[pa.Array], first_turns: np.ndarray) -> pa.Array:
    """Scatter each column of segments to its places in one buffer, and cut that at ``first_turns``."""
    columns = [unpack_binary(segment) for segment in segments]
    lengths = np.column_stack([np.diff(offsets) for _, offsets in columns])
    places = lengths_to_offsets(lengths.ravel())
    buffer = pa.allocate_buffer(places[-1])
    output = np.frombuffer(buffer, np.uint8)
    for number, (data, _) in enumerate(columns):
        output[
            concat_ranges(places[number : -1 : len(columns)], lengths[:, number])
        ] = data
    bounds = pa.py_buffer(places[first_turns * len(columns)])
    return pa.Array.from_buffers(
        pa.large_string(), len(first_turns) - 1, [None, bounds, buffer]
    )
