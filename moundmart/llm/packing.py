"""Pack documents into fixed-length training sequences with balanced compute cost.

With attention masked per document, a piece of n tokens costs n + n^2 / `attention_parity`.
Pieces are assigned longest first to the lowest-cost sequence with enough remaining capacity, which
avoids stragglers within a training step. Documents are hash-partitioned by id into pools of
bounded size, and each pool is packed independently.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundmart.llm.corpus import prepare_corpus
from moundmart.llm.tokens import BroadcastTokenizer

SEQUENCE_TOKENS = 4096
# The length at which attention costs as much as the dense layers: 6x the model's hidden size.
ATTENTION_PARITY = 6 * 2048
POOL_BYTES = 3 << 20
ID_BYTES = 4

_ROW_BYTES = 32
_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
    " cost double, ids binary"
)


class Placement(NamedTuple):
    document: int
    start: int
    length: int
    sequence: int
    offset: int


def pack_documents(
    docs: DataFrame,
    tokenizer: BroadcastTokenizer,
    capacity: int = SEQUENCE_TOKENS,
    attention_parity: float = ATTENTION_PARITY,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Return one row per document piece with its source range, placement, `cost` and token `ids`.

    `start` and `length` index into the document's `doc_tokens` tokens; `offset` is the position in
    the sequence. `ids` holds little-endian uint32 values. Every token belongs to exactly one piece,
    and each pool's unused capacity is less than one sequence. An empty or null text yields only the
    EOS token. Ties in piece length go to the smaller `doc_id`. Document ids are deduplicated and
    null ids dropped. Empty input produces no pieces.
    """
    docs = prepare_corpus(docs)
    total_bytes = docs.select(
        F.sum(F.octet_length("text").cast("long") + _ROW_BYTES)
    ).first()[0]
    num_pools = (total_bytes or 0) // pool_bytes + 1

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("doc_id")
        encoded = tokenizer.encode(pool["text"].combine_chunks())
        lengths = encoded.value_lengths().to_numpy()
        ids = encoded.values.to_numpy().astype("<u4")
        placements = list(place(lengths.tolist(), capacity, attention_parity))
        document, start, length, sequence, offset = np.array(placements, np.int64).T
        flat_starts = encoded.offsets.to_numpy()[document] + start
        return pa.table(
            {
                "doc_id": pool["doc_id"].take(document),
                "start": start,
                "length": length,
                "doc_tokens": lengths[document].astype(np.int64),
                "sequence_id": sequence * num_pools + pool["pool"][0].as_py(),
                "offset": offset,
                "cost": compute_piece_cost(length, attention_parity),
                "ids": [
                    ids[pos : pos + count].tobytes()
                    for pos, count in zip(flat_starts, length)
                ],
            }
        )

    pooled = docs.withColumn("pool", F.pmod(F.xxhash64("doc_id"), F.lit(num_pools)))
    return pooled.groupBy("pool").applyInArrow(pack_pool, _PIECES_SCHEMA)


def to_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its padded `ids` and its pieces' `doc_ids` and `lengths`."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("cost").alias("cost")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padding = F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    return sequences.select(
        "sequence_id",
        F.rpad(ids, capacity * ID_BYTES, padding).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
        "cost",
    )


def compute_piece_cost(length, attention_parity: float):
    """Return the cost for a scalar or array `length`, in units of per-token dense-layer cost."""
    return length + length * length / attention_parity


def place(
    lengths: Sequence[int], capacity: int, attention_parity: float
) -> Iterator[Placement]:
    """Bin-pack documents into the minimum number of sequences.

    Documents longer than `capacity` are split. A piece that fits in no sequence is split again to
    fill the one with the most free space, and the remainder is requeued.
    """
    pieces = [
        (-min(capacity, length - start), document, start)
        for document, length in enumerate(lengths)
        for start in range(0, length, capacity)
    ]
    heapify(pieces)
    # Piece lengths never increase, so a sequence with enough space stays eligible until next used.
    space_heap = [
        (0, 0.0, sequence) for sequence in range(-(-sum(lengths) // capacity))
    ]
    cost_heap: list[tuple[float, int, int]] = []
    while pieces:
        neg_length, document, start = heappop(pieces)
        length = -neg_length
        while space_heap and space_heap[0][0] + length <= capacity:
            used, cost, sequence = heappop(space_heap)
            heappush(cost_heap, (cost, sequence, used))
        if cost_heap:
            cost, sequence, used = heappop(cost_heap)
        else:
            used, cost, sequence = heappop(space_heap)
            free_space = capacity - used
            heappush(pieces, (free_space - length, document, start + free_space))
            length = free_space
        yield Placement(document, start, length, sequence, used)
        heappush(
            space_heap,
            (
                used + length,
                cost + compute_piece_cost(length, attention_parity),
                sequence,
            ),
        )
