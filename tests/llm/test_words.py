import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from haulscope.llm.words import LOWERCASE_TABLE, TokenizedTexts
from tests.llm.brute_force import ascii_lower, ngrams_or_whole, split_words


@settings(deadline=None, database=None)
@given(st.lists(st.text("aaaabAÉ😀\x00\xa0 \n", max_size=40), min_size=1, max_size=6))
def test_ngram_hashes_are_equal_iff_words_are_equal(texts):
    tokenized = TokenizedTexts(pa.array(texts), LOWERCASE_TABLE)
    _, starts, ends = tokenized.windows(2, or_whole=True)
    ngrams = [
        ngram
        for text in texts
        for ngram in ngrams_or_whole(split_words(ascii_lower(text)), 2)
    ]
    assert tokenized.joined(starts, ends) == [
        " ".join(ngram).encode() for ngram in ngrams
    ]
    hashes = tokenized.run_hashes(starts, ends).tolist()
    assert len(set(hashes)) == len(set(ngrams)) == len(set(zip(hashes, ngrams)))
