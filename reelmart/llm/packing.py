"""Hierarchical multi-length packing of documents into training sequences.

Documents are hash-partitioned into pools of bounded size, which also mixes their sources, and each
pool is tokenised and packed by one task. Short documents go to short windows, where attention is
cheap, unless they are needed to fill longer ones. The sequences of each tier are then grouped into
training steps that balance the load across devices (Yao et al., 2025).
"""

import math
from bisect import bisect_right, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmart.llm.tokenizer import encode, load_tokenizer

TOKEN_DTYPE = np.dtype("<u4")

_IDS_PER_POOL = 1 << 36
# Assumed per-row overhead, so that empty texts also count towards the pool size.
_ROW_BYTES = 64
_PLACEMENT_COLUMNS = (
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "tier",
    "step_id",
    "device",
)


@dataclass(frozen=True)
class PackingPlan:
    """Packing settings: ascending window sizes (``tiers``), ``devices`` per step and the EOS id.

    In each step, a device gets windows of a single tier, with a token budget of one longest window.
    With ``close_gaps``, the least-filled windows of a tier are split to fill the others. Without
    it, documents that fit the longest window are never split, at the cost of padding. Each tier of
    a pool may end in a partial step, so ``pool_bytes`` should be large enough for many steps.
    """

    tiers: tuple[int, ...] = (512, 1024, 2048)
    devices: int = 8
    end_id: int = 1
    close_gaps: bool = True
    pool_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if (
            not all(lower < upper for lower, upper in pairwise((0, *self.tiers)))
            or self.devices < 1
        ):
            raise ValueError(
                "tiers must be positive and ascending, and a step needs a device"
            )


class Piece(NamedTuple):
    """A span of ``length`` tokens at offset ``start``. ``document`` is an index into the pool."""

    length: int
    document: int
    start: int

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split into the first ``length`` tokens and the remainder."""
        remainder = Piece(self.length - length, self.document, self.start + length)
        return self._replace(length=length), remainder

    def chopped(self, size: int) -> Iterator["Piece"]:
        """Yield chunks of ``size`` tokens. The last chunk may be shorter."""
        for offset in range(0, self.length, size):
            yield Piece(
                min(size, self.length - offset), self.document, self.start + offset
            )


Window = list[Piece]


def pack_documents(
    documents: DataFrame,
    plan: PackingPlan = PackingPlan(),
    tokenizer_path: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise and pack documents into one row per piece, with ``ids`` as little-endian uint32.

    A piece covers ``length`` of the ``doc_tokens`` tokens of ``doc_id``, beginning at ``start``,
    and is placed at ``offset`` in ``sequence_id``. That sequence is a window of ``tier`` tokens,
    assigned to ``device`` in ``step_id``. Sequence and step ids are unique but not consecutive.
    With ``close_gaps``, at most one window per pool is not full. The result does not depend on
    partitioning.

    Null or empty text yields only the EOS token, and long text is split into maximum-length windows
    plus a remainder. Every row is packed, even if its id is null or duplicated. Ties between pieces
    of equal length are broken by a row hash. Other columns are ignored.
    """
    texts_df = documents.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")
    )
    texts_df = texts_df.withColumn(
        "size", F.zeroifnull(F.octet_length("text")) + _ROW_BYTES
    )
    num_pools = max(
        1, math.ceil((texts_df.agg(F.sum("size")).first()[0] or 0) / plan.pool_bytes)
    )
    tokenizer = documents.sparkSession.sparkContext.broadcast(
        load_tokenizer(tokenizer_path)
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        eos = np.array([plan.end_id], TOKEN_DTYPE)
        for first_id, pool in _iter_pools(batches, 2 * plan.pool_bytes):
            tokens = [
                np.concatenate(
                    [encode(tokenizer.value, text.as_py()), eos], dtype=TOKEN_DTYPE
                )
                for text in pool["text"]
            ]
            yield from _pack_pool(pool["doc_id"], tokens, plan, first_id).to_batches()

    row_hash = F.xxhash64("doc_id", "text")
    schema = StructType.fromDDL(
        ", ".join(f"{name} long" for name in _PLACEMENT_COLUMNS) + ", ids binary"
    )
    return (
        texts_df.withColumns(
            {"draw": row_hash, "pool": F.pmod(row_hash, F.lit(num_pools))}
        )
        .repartition("pool")
        .sortWithinPartitions("pool", "draw")
        .mapInArrow(pack_partition, StructType([texts_df.schema["doc_id"], *schema]))
    )


def assemble_sequences(pieces: DataFrame, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to the tier size and piece ``lengths``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(np.array(pad_id, TOKEN_DTYPE).tobytes())
    padded = F.call_function(
        "rpad", token_ids, (F.col("tier") * TOKEN_DTYPE.itemsize).cast("int"), padding
    )
    keys = ["sequence_id", "tier", "step_id", "device"]
    sequences_df = pieces.groupBy(*keys).agg(sorted_pieces.alias("pieces"))
    return sequences_df.select(
        *keys, F.col("pieces.length").alias("lengths"), padded.alias("ids")
    )


def pack_tiers(lengths: Iterable[int], plan: PackingPlan) -> dict[int, list[Window]]:
    """Bin-pack documents of the given lengths and return the windows for each tier.

    A piece belongs to the shortest tier that fits it. Working from the longest tier down, each
    window starts with the tier's longest piece and is greedily filled with the longest piece that
    still fits: first from its own tier, then from shorter ones.
    """
    documents = (
        Piece(length, doc_index, 0) for doc_index, length in enumerate(lengths)
    )
    pending = sorted(
        piece for document in documents for piece in document.chopped(plan.tiers[-1])
    )
    windows_by_tier = {}
    for size, next_size in pairwise([*reversed(plan.tiers), 0]):
        windows = []
        while pending and pending[-1].length > next_size:
            windows.append(_fill_window(pending, size))
        if plan.close_gaps:
            windows = _compact_windows(windows, size)
            if next_size and windows and _count_tokens(windows[-1]) < size:
                for piece in (
                    chunk
                    for leftover in windows.pop()
                    for chunk in leftover.chopped(next_size)
                ):
                    insort(pending, piece)
        windows_by_tier[size] = windows
    return windows_by_tier


def balance_steps(
    windows: list[Window], per_device: int, devices: int
) -> list[list[list[Window]]]:
    """Group windows into steps with one list per device. Only the last step may be partial.

    Attention cost is quadratic in piece length. Windows of similar cost share a step and are
    assigned to its devices in snake order.
    """
    by_cost = sorted(
        windows, key=lambda window: -sum(piece.length**2 for piece in window)
    )
    snake_order = [*range(devices), *reversed(range(devices))]
    steps = []
    for start in range(0, len(by_cost), per_device * devices):
        steps.append([[] for _ in range(devices)])
        for index, window in enumerate(by_cost[start : start + per_device * devices]):
            steps[-1][snake_order[index % len(snake_order)]].append(window)
    return steps


def _count_tokens(window: Window) -> int:
    return sum(piece.length for piece in window)


def _fill_window(pending: list[Piece], capacity: int) -> Window:
    window = []
    while num_fitting := bisect_right(pending, capacity, key=attrgetter("length")):
        window.append(pending.pop(num_fitting - 1))
        capacity -= window[-1].length
    return window


def _compact_windows(windows: list[Window], size: int) -> list[Window]:
    """Fill the fullest windows with pieces from the emptiest. Only the last may remain partial."""
    windows = sorted(windows, key=_count_tokens, reverse=True)
    needed = math.ceil(sum(map(_count_tokens, windows)) / size)
    compacted = windows[:needed]
    leftovers = [piece for window in windows[needed:] for piece in window]
    for window in compacted:
        capacity = size - _count_tokens(window)
        while capacity and (leftovers or window is not compacted[-1]):
            piece = (leftovers or compacted[-1]).pop()
            if piece.length > capacity:
                piece, remainder = piece.cut(capacity)
                leftovers.append(remainder)
            window.append(piece)
            capacity -= piece.length
    return compacted


def _iter_pools(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[tuple[int, pa.Table]]:
    """Yield each pool's first available id and its rows. Pools skewed by duplicates are chunked.

    A chunk has fewer sequences than bytes, so advancing the id by its byte size avoids collisions.
    """
    buffered = []
    size = 0
    current_pool = None
    first_id = 0
    for batch in batches:
        start, row_sizes = 0, batch["size"].to_pylist()
        for row, pool in enumerate(batch["pool"].to_pylist()):
            if pool != current_pool or size >= max_bytes:
                if size:
                    yield first_id, pa.Table.from_batches([*buffered, batch[start:row]])
                first_id = (
                    first_id + size if pool == current_pool else pool * _IDS_PER_POOL
                )
                buffered = []
                size = 0
                current_pool = pool
                start = row
            size += row_sizes[row]
        buffered.append(batch[start:])
    if size:
        yield first_id, pa.Table.from_batches(buffered)


def _pack_pool(
    doc_ids: pa.ChunkedArray, tokens: list[np.ndarray], plan: PackingPlan, first_id: int
) -> pa.Table:
    steps = [
        (tier, step)
        for tier, windows in pack_tiers(map(len, tokens), plan).items()
        for step in balance_steps(windows, plan.tiers[-1] // tier, plan.devices)
    ]
    sequences = [
        (window, (tier, step_id, device))
        for step_id, (tier, step) in enumerate(steps, first_id)
        for device, windows in enumerate(step)
        for window in windows
    ]
    doc_indices, placements, token_ids = [], [], []
    for sequence_id, (window, schedule) in enumerate(sequences, first_id):
        offset = 0
        for length, doc_index, start in window:
            doc_tokens = tokens[doc_index]
            doc_indices.append(doc_index)
            placements.append(
                (start, length, len(doc_tokens), sequence_id, offset, *schedule)
            )
            token_ids.append(doc_tokens[start : start + length].tobytes())
            offset += length
    columns = dict(
        zip(_PLACEMENT_COLUMNS, np.array(placements, np.int64).T, strict=True)
    )
    return pa.table({"doc_id": doc_ids.take(doc_indices), **columns, "ids": token_ids})
