"""Byte-level BPE tokenizers, loaded once and broadcast to the executors."""

import json
import os
from pathlib import Path

import numpy as np
import tiktoken

DEFAULT_FILE = "byte_bpe_50k.json"

# Splits text before BPE merges are applied. Consuming whitespace 256 characters at a time gives the
# same matches, but prevents a regex stack overflow on runs of millions of characters.
_PRETOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{256})*\s+(?!\S)|\s+"


def load_tokenizer(path: str | None = None) -> tiktoken.Encoding:
    """Load a byte-level BPE file in ``tokenizers`` format, by default from ``TOKENIZER_DIR``.

    Encoding uses ``tiktoken``, which produces the same token ids four times as fast. Files for
    which the ids would differ are rejected.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    if not _is_plain_byte_bpe(spec):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    special = {token["content"]: token["id"] for token in spec["added_tokens"]}
    char_to_byte = _bytes_by_character()
    ranks = {
        bytes(map(char_to_byte.get, token)): rank
        for token, rank in spec["model"]["vocab"].items()
        if token not in special
    }
    return tiktoken.Encoding(
        path,
        pat_str=_PRETOKENIZER_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special,
    )


def encode(tokenizer: tiktoken.Encoding, text: str | None) -> np.ndarray:
    """Encode text as token ids (empty for null). Special token strings map to their own ids."""
    return tokenizer.encode_to_numpy(text or "", allowed_special="all")


def _is_plain_byte_bpe(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    if (
        model["type"] != "BPE"
        or spec["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
    ):
        return False
    if pre_tokenizer["add_prefix_space"] or not pre_tokenizer.get("use_regex", True):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return merged_ids == sorted(merged_ids)


def _bytes_by_character() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable bytes are unchanged; others start at U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    remapped = {chr(256 + index): byte for index, byte in enumerate(non_printable)}
    return {chr(byte): byte for byte in printable} | remapped
