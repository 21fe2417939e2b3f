"""Encode conversations as token ids for fine-tuning, and decode them back to text.

Each role and text is encoded separately, and the template's markers are inserted as reserved ids
that no text can produce. As a result, no token spans a boundary and the loss mask is exact.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmart.llm.tokenizer import encode, load_tokenizer
from reelmart.llm.words import lengths_to_offsets
from reelmart.operators.ordered import OrderedGroups
from reelmart.operators.scratch import materialize

ROWS_PER_BATCH = 256

Turn = tuple[str, str]


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format: ``begin``, then ``role_start``, role, ``role_end``, text, ``turn_end`` per turn.

    The four markers take the first ids after the vocabulary, in that order. The loss mask covers
    the text of each ``trained_roles`` turn and its end marker, so that the model learns to stop.
    """

    begin: str = "<s>"
    role_start: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"
    trained_roles: tuple[str, ...] = ("assistant",)


class ChatCodec:
    r"""Converts between conversation turns and token ids for a given template and tokenizer.

    A marker or special token inside a role or text is escaped with a backslash after its first
    character, as in ``<\/s>``, even if it already has backslashes there. Escaping is reversible,
    and the decoded conversation is safe to re-encode as a single string.
    """

    def __init__(self, template: ChatTemplate, tokenizer: tiktoken.Encoding) -> None:
        self._template = template
        self._tokenizer = tokenizer
        self._markers = [
            template.begin,
            template.role_start,
            template.role_end,
            template.turn_end,
        ]
        control_tokens = [*self._markers, *sorted(tokenizer.special_tokens_set)]
        unsafe_chars = {"\\", *(token[:1] for token in control_tokens)}
        if any(
            len(token) < 2 or unsafe_chars & set(token[1:]) for token in control_tokens
        ):
            raise ValueError(
                "a control string holds a backslash or the first character of one"
            )
        patterns = [
            (re.escape(token[0]), rf"(?=\\*{re.escape(token[1:])})")
            for token in control_tokens
        ]
        self._bare = re.compile("|".join(first + rest for first, rest in patterns))
        self._escaped = re.compile(
            "|".join(rf"{first}\\{rest}" for first, rest in patterns)
        )

    def escape(self, text: str) -> str:
        """The text without any control string."""
        return self._bare.sub(lambda match: match[0] + "\\", text)

    def unescape(self, text: str) -> str:
        """Reverse ``escape`` to restore the original text."""
        return self._escaped.sub(lambda match: match[0][:-1], text)

    def assemble(
        self, turns: Iterable[Turn], part: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the turns as token ids and a loss mask. Only part 0 starts with ``begin``."""
        begin, role_start, role_end, turn_end = (
            self._tokenizer.n_vocab + np.arange(4)[:, None]
        )
        segments, trained_indices = [begin] if part == 0 else [], []
        for role, text in turns:
            segments += [
                role_start,
                self._encode(role),
                role_end,
                self._encode(text),
                turn_end,
            ]
            if role in self._template.trained_roles:
                trained_indices.append(len(segments) - 2)
        offsets = lengths_to_offsets([len(seg) for seg in segments])
        text_indices = np.array(trained_indices, int)
        mask_deltas = np.zeros(offsets[-1] + 1, np.int8)
        mask_deltas[offsets[text_indices]], mask_deltas[offsets[text_indices + 2]] = (
            1,
            -1,
        )
        return (
            np.concatenate(segments).astype(np.int32),
            np.cumsum(mask_deltas[:-1]) > 0,
        )

    def render(self, ids: np.ndarray) -> str:
        """Decode token ids to a string, including markers and leaving the content escaped."""
        return "".join(marker + text for marker, text in self._segments(ids))

    def turns(self, ids: np.ndarray) -> list[Turn]:
        """Decode token ids back into the original turns."""
        without_begin = ids[ids != self._tokenizer.n_vocab]
        contents = [self.unescape(text) for _, text in self._segments(without_begin)]
        return list(zip(contents[1::3], contents[2::3], strict=True))

    def loss_text(self, ids: np.ndarray, mask: np.ndarray) -> str:
        """Return the unescaped text selected by the loss mask."""
        return "".join(self.unescape(text) for _, text in self._segments(ids[mask]))

    def _encode(self, content: str) -> np.ndarray:
        return encode(self._tokenizer, self.escape(content))

    def _segments(self, ids: np.ndarray) -> Iterator[tuple[str, str]]:
        """Yield (marker, following text) pairs, starting with an empty marker for leading text."""
        positions = np.flatnonzero(ids >= self._tokenizer.n_vocab)
        markers = [
            "",
            *(self._markers[i] for i in ids[positions] - self._tokenizer.n_vocab),
        ]
        for marker, start, end in zip(
            markers, [0, *positions + 1], [*positions, None], strict=True
        ):
            yield marker, self._tokenizer.decode(ids[start:end].tolist())


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    tokenizer_path: str | None = None,
    turns_per_part: int = 1_024,
) -> DataFrame:
    """Return ``input_ids`` and an equal-length ``loss_mask`` for each ``conv_id`` and ``part``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Texts are
    never truncated, but conversations are split into zero-indexed parts of up to ``turns_per_part``
    turns, so that no task collects an unbounded conversation. ``is_whole`` flags single-part
    conversations. Concatenating the parts gives exactly the ids and mask of the full conversation.

    Rows are ordered by turn (nulls last), with ties broken by role and text. Duplicate rows are
    kept as repeated turns. A null role or text is treated as empty, and rows with a null
    ``conv_id`` are dropped.
    """
    codec = _broadcast_codec(turns, template, tokenizer_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            parts = (
                map(itemgetter("role", "text"), part)
                for part in batch["turns"].to_pylist()
            )
            part_numbers = batch["part"].to_pylist()
            ids, masks = zip(
                *map(codec.value.assemble, parts, part_numbers), strict=True
            )
            with_ids = batch.drop_columns("turns").append_column(
                "input_ids", pa.array(ids)
            )
            yield with_ids.append_column("loss_mask", pa.array(masks))

    cleaned = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    sort_cols = cleaned.columns[1:]
    schema = _schema_with_conv_id(
        turns, "part long, input_ids array<int>, loss_mask array<boolean>"
    )

    def format_parts(parts: DataFrame, is_whole: bool) -> DataFrame:
        sorted_turns = F.sort_array(F.collect_list(F.struct(sort_cols))).alias("turns")
        grouped = parts.groupBy("conv_id", "part").agg(sorted_turns)
        return grouped.mapInArrow(encode_batches, schema).withColumn(
            "is_whole", F.lit(is_whole)
        )

    # Only long conversations need row numbers. The rest are shuffled just once.
    long_convs = materialize(
        cleaned.groupBy("conv_id").count().where(F.col("count") > turns_per_part)
    )
    short_turns, long_turns = (
        cleaned.join(long_convs, "conv_id", how) for how in ("anti", "semi")
    )
    numbered = (
        OrderedGroups.of(long_turns, "conv_id", sort_cols).with_row_number("place").rows
    )
    part = F.floor((F.col("place") - 1) / turns_per_part)
    single_part = format_parts(
        short_turns.withColumn("part", F.lit(0).cast("long")), is_whole=True
    )
    return single_part.union(
        format_parts(numbered.withColumn("part", part), is_whole=False)
    )


def compute_conversation_digests(
    formatted: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Decode ``format_conversations`` output and compute checksums and counts per ``conv_id``.

    ``turns_sha256`` hashes the newline-terminated role and text of all ``n_turns`` turns.
    ``loss_sha256`` and ``loss_chars`` are the hash and length of the text selected by the loss
    mask, and ``formatted_chars`` is the length of the rendered conversation. Compare these with the
    source to verify that nothing was dropped or leaked into the loss. Parts are hashed
    incrementally, in order.
    """
    codec = _broadcast_codec(formatted, template, tokenizer_path)

    def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (row for batch in batches for row in zip(*batch.columns, strict=True))
        digests = []
        for conv_id, conv_parts in groupby(parts, key=lambda part: part[0].as_py()):
            digests.append(
                {"conv_id": conv_id} | _digest_conversation(codec.value, conv_parts)
            )
            if len(digests) == ROWS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(digests, arrow_schema)
                digests = []
        yield pa.RecordBatch.from_pylist(digests, arrow_schema)

    schema = _schema_with_conv_id(
        formatted,
        "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long",
    )
    arrow_schema = to_arrow_schema(schema)
    multi_part = formatted.where("NOT is_whole").repartition("conv_id")
    single_part_digests, multi_part_digests = (
        parts.select("conv_id", "input_ids", "loss_mask").mapInArrow(
            digest_batches, schema
        )
        for parts in (
            formatted.where("is_whole"),
            multi_part.sortWithinPartitions("conv_id", "part"),
        )
    )
    return single_part_digests.union(multi_part_digests)


def _digest_conversation(codec: ChatCodec, parts: Iterable[tuple]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
    for _, *arrays in parts:
        ids, mask = (array.values.to_numpy(zero_copy_only=False) for array in arrays)
        turns, loss_text = codec.turns(ids), codec.loss_text(ids, mask)
        turns_hash.update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
        loss_hash.update(loss_text.encode())
        counts["n_turns"] += len(turns)
        counts["loss_chars"] += len(loss_text)
        counts["formatted_chars"] += len(codec.render(ids))
    return counts | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _broadcast_codec(
    df: DataFrame, template: ChatTemplate, path: str | None
) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(
        ChatCodec(template, load_tokenizer(path))
    )


def _schema_with_conv_id(df: DataFrame, ddl: str) -> StructType:
    return StructType([df.schema["conv_id"], *StructType.fromDDL(ddl)])


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, len(batch), ROWS_PER_BATCH):
            yield batch.slice(offset, ROWS_PER_BATCH)
