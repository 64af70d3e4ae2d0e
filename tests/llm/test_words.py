import random
import unicodedata
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm.batches import slice_texts_by_bytes
from martwright.llm.edits import are_similar, edit_distance
from martwright.llm.minhash import minhash
from martwright.llm.words import TokenizedBatch
from tests.llm.support import jaccard, generate_text, replace_words

TEXT_LISTS = st.lists(
    st.none() | st.text("abAB1 \n\x00.,_éÉİß́ —漢😀𐐀", max_size=30),
    min_size=1,
    max_size=5,
)
SHORT_TEXT = st.text("abé", max_size=12)
thorough_settings = settings(max_examples=300, deadline=None, database=None)


def reference_tokenize(text):
    runs = groupby(text or "", lambda char: unicodedata.category(char)[0] in "LMN")
    return ["".join(run) for is_word, run in runs if is_word]


@thorough_settings
@given(TEXT_LISTS)
def test_token_spans_match_source_text_and_hashes_match_lowercased_tokens(texts):
    batch = TokenizedBatch(pa.array(["skipped", *texts], pa.string())[1:])
    token_indices = np.arange(len(batch.hashes))
    spans = list(zip(*batch.character_spans(token_indices, token_indices + 1)))
    for text, token_start, token_end in zip(texts, batch.bounds, batch.bounds[1:]):
        assert [
            text[start:end] for start, end in spans[token_start:token_end]
        ] == reference_tokenize(text)
    lowercased = pc.utf8_lower(
        pa.array(
            [word for text in texts for word in reference_tokenize(text)], pa.string()
        )
    ).to_pylist()
    assert (
        len(set(lowercased))
        == len(set(batch.hashes))
        == len(set(zip(lowercased, batch.hashes)))
    )


@thorough_settings
@given(TEXT_LISTS)
def test_lines_are_numbered_per_text(texts):
    text_indices, line_numbers, bounds = TokenizedBatch(
        pa.array(texts, pa.string())
    ).lines()
    assert list(zip(text_indices, line_numbers, np.diff(bounds))) == [
        (text_index, line_number, len(reference_tokenize(line)))
        for text_index, text in enumerate(texts)
        for line_number, line in enumerate((text or "").split("\n"))
    ]


def test_token_sequence_hash_depends_on_order_but_not_position():
    batch = TokenizedBatch(
        pa.array(["one two three", "Zero: ONE, two\nthree!", "two one three"])
    )
    original, shifted, reordered = batch.run_hashes(
        np.array([0, 4, 7]), np.array([3, 7, 10])
    )
    assert original == shifted != reordered


def test_character_ngrams_encode_word_boundaries():
    batch = TokenizedBatch(pa.array(["abcd xabcdx ABCD!"]))
    ngrams, token_indices = batch.character_grams(np.arange(3), 4)
    standalone, embedded, uppercase = (
        set(ngrams[token_indices == index]) for index in range(3)
    )
    assert (len(standalone), len(embedded), len(standalone & embedded)) == (3, 5, 1)
    assert standalone == uppercase


def test_minhash_approximates_jaccard_similarity():
    texts = [
        generate_text(1, 200),
        replace_words(generate_text(1, 200), 20, 60, 100, 140, 180),
    ]
    batch = TokenizedBatch(pa.array(texts))
    left_signature, right_signature = minhash(
        *batch.shingles(batch.bounds[:-1], batch.bounds[1:], 5), 4000
    )
    assert abs((left_signature == right_signature).mean() - jaccard(*texts)) < 0.02


def test_slices_cover_all_texts_without_splitting_any():
    texts = pa.array(["aa", None, "bb", "c" * 50, "", "d"])
    assert slice_texts_by_bytes(texts, 4) == [slice(0, 3), slice(3, 4), slice(4, 6)]


@thorough_settings
@given(SHORT_TEXT, SHORT_TEXT, st.sampled_from([0.5, 0.75, 0.85, 1]))
def test_edit_distance_matches_reference_levenshtein(left, right, threshold):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    max_length = max(len(left), len(right), 1)
    assert edit_distance(left, right) == row[-1]
    assert are_similar(left, right, threshold) == (
        (max_length - row[-1]) / max_length >= threshold
    )


def test_distance_bounds_do_not_change_similarity_result():
    rng = random.Random(4)
    for seed in range(300):
        original = edited = generate_text(seed, rng.randint(10, 80))
        for _ in range(rng.randint(0, 25)):
            start = rng.randrange(len(edited))
            edited = (
                edited[:start]
                + "z" * rng.randint(1, 6)
                + edited[start + rng.randint(0, 6) :]
            )
        max_length = max(len(original), len(edited))
        similarity = (max_length - edit_distance(original, edited)) / max_length
        assert are_similar(original, edited, similarity) and not are_similar(
            original, edited, similarity + 1e-9
        )


def test_long_line_with_sparse_edits_skips_quadratic_edit_distance(monkeypatch):
    monkeypatch.delattr("martwright.llm.edits.edit_distance")
    line = generate_text("long", 100_000)
    assert are_similar(line, replace_words(line, *range(0, 100_000, 5000)), 0.85)
