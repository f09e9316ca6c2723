"""Test vectorised text operations against Python's built-in string handling."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from wagerlake.llm.batches import WHITE_SPACE, Words, split_text_batch

TEXTS = st.lists(
    st.none() | st.text("aAbÉ \n\0😀", max_size=40), min_size=1, max_size=6
)


@settings(database=None, derandomize=True, deadline=None)
@given(TEXTS)
def test_split_matches_regex_and_hashes_are_consistent(texts):
    sliced = pa.array(["skipped", *texts], pa.string())[1:]
    words = Words.split(sliced, WHITE_SPACE)
    expected = [
        re.findall(rb"[^ \n]+", (text or "").encode().lower()) for text in texts
    ]
    actual = words.strings(np.arange(len(words))).to_pylist()

    assert words.counts.tolist() == [len(text_words) for text_words in expected]
    assert actual == [word for text_words in expected for word in text_words]
    assert (
        len(set(zip(actual, words.hashes())))
        == len(set(actual))
        == len(set(words.hashes()))
    )


def test_long_word_hash_depends_on_chunk_order():
    texts = pa.array(["a" * 8 + "b" * 8 + "c" * 8, "a" * 8 + "c" * 8 + "b" * 8])
    assert len(set(Words.split(texts, WHITE_SPACE).hashes())) == 2


def test_split_text_batch_preserves_texts_and_order():
    texts = ["x" * 5000, None, "", "y" * 700, "z"] * 4
    batches = [
        batch.to_pylist() for batch in split_text_batch(pa.array(texts), budget=2000)
    ]
    assert len(batches) > 4 and sum(batches, []) == texts
