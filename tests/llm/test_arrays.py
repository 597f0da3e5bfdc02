"""Test word splitting, hashing and array packing against plain Python references."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra import numpy as np_st

from tests.llm.corpora import split_words
from worthline.llm.arrays import Texts, slice_by_bytes
from worthline.llm.exchange import pack_arrays, unpack_arrays

TEXTS = st.lists(
    st.none() | st.text("ab\x00é\U0001f600 \t\n\r\x0b\x1c ", max_size=60),
    min_size=1,
    max_size=8,
)


@given(TEXTS)
@settings(deadline=None)
def test_hashes_match_iff_words_are_equal(texts):
    packed = Texts.of(pa.array(["left out", *texts], pa.string())[1:])
    words = packed.words()
    expected = [split_words(text) for text in texts]
    assert words.per_text.tolist() == list(map(len, expected))
    all_words = sum(expected, [])
    hashes = packed.hashes(words).tolist()
    assert len(set(all_words)) == len(set(hashes)) == len(set(zip(all_words, hashes)))


def test_long_word_hash_depends_on_all_bytes_and_their_order():
    chunks = ["aaaaaaaa", "bbbbbbbb", "cccccccc"]
    words = [a + b + c for a in chunks for b in chunks for c in chunks] + [
        "a" * length for length in range(25, 60)
    ]
    texts = Texts.of(pa.array([" ".join(words)]))
    assert len(set(texts.hashes(texts.words()))) == len(words)


@given(
    st.lists(
        np_st.arrays(
            st.sampled_from(["u1", "u2", "i4", "i8", "u8", "f8"]), st.integers(0, 40)
        ),
        max_size=4,
    )
)
@settings(deadline=None)
def test_pack_unpack_round_trip_is_lossless(arrays):
    arrays += [np.sort(array) for array in arrays]
    assert [
        (array.dtype, array.tobytes()) for array in unpack_arrays(pack_arrays(*arrays))
    ] == [(array.dtype, array.tobytes()) for array in arrays]


def test_slices_respect_byte_limit_without_splitting_rows():
    texts = ["short"] * 50 + ["long" * 500] + ["short"] * 50
    chunks = list(slice_by_bytes(pa.array(texts), 100))
    assert sum((chunk.to_pylist() for chunk in chunks), []) == texts
    assert all(chunk.nbytes <= 100 or len(chunk) == 1 for chunk in chunks)
