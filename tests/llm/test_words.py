"""Test word hashing against plain whitespace tokenization."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from clickstrata.llm.words import ISOLATE_PUNCTUATION, hash_words, utf8_chunks
from tests.llm.corpus import ascii_lower, split_on_whitespace

PARTS = ["a", "A", "é", "É", " ", "\n", "\v", "\x00", " ", "abcdefgh"]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(PARTS), max_size=14).map("".join), max_size=6
)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 3))
def test_hashes_are_equal_iff_ngrams_are_equal(texts, n):
    pairs = set()
    chunks = list(utf8_chunks(pa.array(texts, pa.string()), size=20))
    assert [text.decode() for chunk in chunks for text in chunk] == [
        text or "" for text in texts
    ]
    for chunk in chunks:
        ngram_hashes = hash_words(chunk).ngrams(n)
        for index, text in enumerate(chunk):
            words = split_on_whitespace(ascii_lower(text.decode()))
            ngrams = zip(*(words[offset:] for offset in range(n)))
            pairs.update(zip(ngrams, ngram_hashes.of_text(index).tolist(), strict=True))
    assert len(pairs) == len(dict(pairs)) == len({value for _, value in pairs})


def test_isolate_punctuation_hashes_punctuation_as_separate_words():
    joined, spaced = (
        hash_words([text], ISOLATE_PUNCTUATION).hashes
        for text in (b"so!!x", b"so !! x")
    )
    assert joined.tolist() == spaced.tolist()
