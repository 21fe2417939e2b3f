"""Tests for vectorised word splitting, n-gram hashing and the tokenizer."""

import os
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm import words as words_module
from reelmart.llm.tokenizer import encode, load_tokenizer
from reelmart.llm.words import WordSplitter, chunk_slices
from tests.llm.corpus import load_reference_tokenizer

TOKENIZER = load_tokenizer()
ORIGINAL = load_reference_tokenizer()
EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "'s",
    "Ab",
    "É",
    "12",
    "!",
    "🙂",
    "<|endoftext|>",
]


@given(st.lists(st.none() | st.text("aB É\n\x0b\xa0,.")))
@settings(deadline=None)
def test_word_splitting_matches_regex(texts):
    words = WordSplitter(r"[a-z\x80-\xFF]", r"[,.]").split(pa.array(texts, pa.string()))
    actual = [[] for _ in texts]
    for text_index, vocab_index in zip(words.owners, words.codes, strict=True):
        actual[text_index].append(words.vocabulary[vocab_index].decode())
    pattern = re.compile("[abÉ\xa0]+|[,.]+")
    assert actual == [pattern.findall((text or "").replace("B", "b")) for text in texts]


def test_ngram_hashes_are_order_sensitive_and_respect_text_boundaries():
    ngram_hashes = (
        WordSplitter(r"\S").split(pa.array(["a b a b", "b a", "b"])).gram_hashes(2)
    )
    ab, ba, ab_again, b, ba_again, a, b_again = ngram_hashes
    assert (ab, ba, b) == (ab_again, ba_again, b_again)
    assert len({ab, ba, b, a}) == 4


def test_chunks_cover_all_texts_without_splitting_them(monkeypatch):
    monkeypatch.setattr(words_module, "CHUNK_BYTES", 10)
    texts = pa.array(["a" * 4, None, "b" * 50, "", "c" * 9, "d"])
    assert list(chunk_slices(texts)) == [slice(0, 3), slice(3, 5), slice(5, 6)]
    assert list(chunk_slices(texts[:0])) == []


@given(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map("".join)
)
@settings(max_examples=500, deadline=None)
def test_token_ids_match_tokenizers_library(text):
    assert (
        encode(TOKENIZER, text).tolist()
        == ORIGINAL.encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize("length", [255, 256, 257, 513, 1_100_000])
def test_long_whitespace_runs_match_reference_encoding(length):
    text = "a" + "\n" * length + "b" + "\n" * length
    assert np.array_equal(encode(TOKENIZER, text), ORIGINAL.encode(text).ids)


def test_rejects_tokenizer_with_normaliser():
    with pytest.raises(ValueError, match="byte-level"):
        load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
