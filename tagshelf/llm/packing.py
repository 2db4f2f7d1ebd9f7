"""Packing documents into training sequences by best-fit decreasing (Ding et al., ICML 2024)."""

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagshelf.llm.arrays import (
    HASH_MULTIPLIER,
    mix64,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
)
from tagshelf.llm.corpus import decodable, document_key, estimate_corpus_bytes
from tagshelf.llm.tasks import ColumnBatch, get_field_ddl, map_batches, slice_batches
from tagshelf.llm.tokenization import broadcast_vocabulary, get_id_encoder

DEFAULT_CONTEXT_LENGTH = 4096

# Token ids are stored as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = "<u4"

# A sequence id stores the bin index in this many low bits and the shard id in the bits above.
_SEQUENCE_BITS = 32
_ENCODE_BATCH_BYTES = 4 << 20


class BestFitPacker:
    """Best-fit bin packer for one shard, backed by a segment tree over the bins' remaining capacities.

    Each bin is a sequence of up to ``window`` tokens. A leaf stores its capacity if some bin has exactly that much
    space left, and 0 otherwise. Each internal node stores the maximum of its children, so a single root-to-leaf
    traversal finds the best-fitting bin.
    """

    def __init__(self, window: int):
        self._window = window
        self._leaves = 1 << window.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._with_room: defaultdict[int, list[int]] = defaultdict(list)
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fitting bin, opening a new one if none fits. Return the bin index and offset."""
        if self._tree[1] >= length:
            node = 1
            while node < self._leaves:
                node = 2 * node + (self._tree[2 * node] < length)
            capacity = node - self._leaves
            bin_index = self._with_room[capacity].pop()
            self._refresh(capacity)
        else:
            capacity, bin_index = self._window, self._opened
            self._opened += 1
        if capacity > length:
            self._with_room[capacity - length].append(bin_index)
            self._refresh(capacity - length)
        return bin_index, self._window - capacity

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        max_capacity = capacity if self._with_room[capacity] else 0
        while node and self._tree[node] != max_capacity:
            self._tree[node] = max_capacity
            node, max_capacity = node // 2, max(max_capacity, self._tree[node ^ 1])


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    window: int = DEFAULT_CONTEXT_LENGTH,
    special_as_text: bool = False,
    shard_bytes: int = 16 << 20,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and pack the tokens into sequences of up to ``window`` tokens.

    Only documents longer than the window are split, into full windows plus a remainder. Pieces are hash-partitioned
    into shards of about ``shard_bytes`` of text. Within a shard, they are streamed in descending length order and each
    is assigned to the fullest sequence it fits in. Sharding wastes about one sequence per shard.

    Returns one row per piece: ``doc_id``, its ``start`` within the document's ``doc_tokens``, its ``length``, its
    ``ids`` as ``TOKEN_ID_DTYPE`` bytes, the ``sequence_id`` and its ``offset`` in that sequence. A null text is treated
    as empty and yields only ``end_id``. Every row is packed regardless of its id, and other columns are ignored. With
    ``special_as_text``, special token strings in a text are encoded as ordinary text.
    """
    if window < 1:
        raise ValueError("a window holds at least one token")
    num_shards = estimate_corpus_bytes(docs) // shard_bytes + 1
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_file)
    piece_schema = f"{get_field_ddl(docs, 'doc_id')}, start long, length long, ids binary, doc_tokens long"
    pieces = map_batches(
        docs.select(
            "doc_id",
            F.xxhash64(document_key()).alias("draw"),
            decodable().alias("text"),
        ),
        partial(
            _tokenize_and_split,
            vocabulary=vocabulary,
            special_as_text=special_as_text,
            end_id=end_id,
            window=window,
        ),
        f"{piece_schema}, draw long",
    )
    pieces = pieces.withColumn("shard", F.pmod("draw", F.lit(num_shards)).cast("int"))
    sorted_pieces = pieces.repartitionById(num_shards, "shard").sortWithinPartitions(
        "shard", F.desc("length"), "draw"
    )
    return map_batches(
        sorted_pieces,
        partial(_assign_to_sequences, window=window),
        f"{piece_schema}, sequence_id long, offset long",
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, window: int = DEFAULT_CONTEXT_LENGTH
) -> DataFrame:
    """Concatenate ``pack_documents`` pieces into rows of ``sequence_id``, ``n_tokens``, ``piece_lengths`` and ``ids``.

    Sequences are padded to ``window`` unless their length is a power of two, since those fit a shorter batch.
    """
    sorted_pieces = F.expr(
        "sort_array(collect_list(struct(offset, length, ids))) AS pieces"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    pad_length_sql = f"if(bit_count(n_tokens) = 1, 0, int({window} - n_tokens))"
    padding_sql = f"unhex(repeat('{np.array(pad_id, TOKEN_ID_DTYPE).tobytes().hex()}', {pad_length_sql}))"
    ids_sql = f"concat(aggregate(pieces.ids, X'', (joined, piece) -> concat(joined, piece)), {padding_sql}) AS ids"
    return sequences.selectExpr(
        "sequence_id", "n_tokens", "pieces.length AS piece_lengths", ids_sql
    )


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Broadcast,
    special_as_text: bool,
    end_id: int,
    window: int,
) -> Iterator[ColumnBatch]:
    hash_counts: Counter[int] = Counter()
    for batch in slice_batches(batches, "text", _ENCODE_BATCH_BYTES):
        token_ids, offsets = get_id_encoder(vocabulary.value, special_as_text).encode(
            batch["text"]
        )
        token_ids = np.insert(token_ids, offsets[1:], end_id).astype(
            TOKEN_ID_DTYPE, copy=False
        )
        doc_tokens = np.diff(offsets).astype(np.int64) + 1
        piece_counts = -(-doc_tokens // window)
        doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
        starts = concat_ranges(0, piece_counts) * window
        lengths = np.minimum(doc_tokens[doc_indices] - starts, window)

        # Salt a task's duplicate rows to spread them across shards. They are interchangeable, so retries are deterministic.
        doc_hashes = batch["draw"].to_numpy().copy()
        for row_index, doc_hash in enumerate(doc_hashes.tolist()):
            doc_hashes[row_index] ^= hash_counts[doc_hash]
            hash_counts[doc_hash] += 1
        yield {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": starts,
            "length": lengths,
            "ids": pack_binary(token_ids, lengths_to_offsets(lengths)),
            "doc_tokens": doc_tokens[doc_indices],
            "draw": mix64(
                doc_hashes.view(np.uint64)[doc_indices]
                + starts.view(np.uint64) * HASH_MULTIPLIER
            ).view(np.int64),
        }


def _assign_to_sequences(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[ColumnBatch]:
    current_shard, packer = None, None
    for batch in batches:
        sequence_ids, offsets = [], []
        for shard, length in zip(
            batch["shard"].to_pylist(), batch["length"].to_pylist()
        ):
            if shard != current_shard:
                current_shard = shard
                packer = BestFitPacker(window)
            bin_index, offset = packer.place(length)
            sequence_ids.append((shard << _SEQUENCE_BITS) + bin_index)
            offsets.append(offset)
        yield dict(
            zip(batch.schema.names, batch.columns),
            sequence_id=sequence_ids,
            offset=offsets,
        )
