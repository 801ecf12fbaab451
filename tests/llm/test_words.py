import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from adstrata.llm.batches import iter_chunks
from adstrata.llm.words import NON_ALPHANUMERIC, WHITESPACE, TokenizedTexts
from tests.llm import brute_force

texts_strategy = st.lists(st.text("aAbÉ😀 \n\v\x00., ", max_size=30), max_size=6)


@settings(deadline=None, database=None)
@given(texts_strategy)
def test_tokenization_matches_regex_reference(texts):
    sliced = pa.array(["before", *texts, "after"], pa.string())[1:-1]
    whitespace_words = [
        brute_force.split_on_whitespace(brute_force.lower(text)) for text in texts
    ]
    assert TokenizedTexts(sliced, WHITESPACE).as_lists().to_pylist() == whitespace_words
    normalized_words = [brute_force.extract_normalized_words(text) for text in texts]
    assert (
        TokenizedTexts(sliced, NON_ALPHANUMERIC).as_lists().to_pylist()
        == normalized_words
    )


@settings(deadline=None, database=None)
@given(texts_strategy)
def test_char_spans_use_code_point_offsets(texts):
    words = TokenizedTexts(pa.array(texts, pa.string()), NON_ALPHANUMERIC)
    word_indices = np.arange(len(words.starts))
    spans = zip(
        words.text_of(word_indices), *words.char_spans(word_indices, word_indices)
    )
    extracted_words = [
        brute_force.lower(texts[text_index][start:end])
        for text_index, start, end in spans
    ]
    assert extracted_words == words.as_lists().flatten().to_pylist()


def test_hashes_depend_on_every_byte_and_word_order():
    variants = ["a" * n + "b" + "a" * (39 - n) for n in range(40)]
    variants += ["a" + "\x00" * n for n in range(20)]
    words = TokenizedTexts(pa.array([" ".join(variants), variants[17]]), WHITESPACE)
    assert (
        len(set(words.hashes)) == len(variants) and words.hashes[-1] == words.hashes[17]
    )
    first, second, third, _ = TokenizedTexts(
        pa.array(["x y x y"]), WHITESPACE
    ).rolling_hashes(2)
    assert first == third != second


def test_iter_chunks_splits_on_row_boundaries_and_keeps_all_rows():
    rows = ["", "a" * 50, "", "b", "c" * 9, "d" * 9, ""]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_chunks([pa.record_batch({"text": rows})], 10)
    ]
    assert chunks == [rows[:2], rows[2:5], rows[5:]]
