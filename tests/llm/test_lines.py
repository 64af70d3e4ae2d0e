import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from martwright.llm.edits import edit_distance
from martwright.llm.lines import (
    LineDedupConfig,
    dedupe_lines,
    drop_duplicate_lines,
    pigeonhole_masks,
    simhash,
)
from martwright.llm.seeds import _sketch_lines, link_by_seeds
from martwright.llm.words import TokenizedBatch
from tests.llm.support import (
    assert_clashing_columns_survive,
    documents,
    generate_text,
    replace_words,
    reference_components,
    with_clashing_columns,
    words_of,
)
from tests.support import assert_same_rows, collect_sorted


def fingerprints(lines):
    tokenized = TokenizedBatch(pa.array(lines))
    return simhash(tokenized.hashes, tokenized.bounds).view(np.uint64)


def mistyped(line, chance, percent):
    """Add synthetic typos at random positions, up to an edit budget of `percent` percent of the line length."""
    characters = list(line)
    letter_positions = [
        position for position, character in enumerate(line) if character != " "
    ]
    for position in chance.sample(letter_positions, len(line) * percent // 100):
        characters[position] = chance.choice(
            [
                "ж",
                line[position] + "ж",
                "" if line[position - 1 : position].strip() else "ж",
            ]
        )
    return "".join(characters)


def with_other_words(line, chance, percent):
    """Replace random words with digits, up to an edit budget of `percent` percent of the line length."""
    words = line.split()
    edit_budget = len(line) * percent // 100
    for position in chance.sample(range(len(words)), len(words)):
        if len(words[position]) <= edit_budget:
            edit_budget -= len(words[position])
            words[position] = "".join(
                chance.choices("0123456789", k=len(words[position]))
            )
    return " ".join(words)


@pytest.mark.parametrize("percent", [15, 25])
def test_detects_duplicates_at_edit_threshold_across_line_lengths(spark, percent):
    rng = random.Random(5)
    texts = {}
    duplicate_ids = {}
    for num_words in (2, 3, 6, 10, 20, 40, 150):
        for edit_fn in (mistyped, with_other_words):
            for _ in range(100):
                doc_id = len(texts)
                line = generate_text(len(texts), num_words)
                texts |= {doc_id: line, doc_id + 1: edit_fn(line, rng, percent)}
                assert (
                    edit_distance(line, texts[doc_id + 1]) <= len(line) * percent // 100
                )
                duplicate_ids.setdefault((num_words, edit_fn), set()).add(doc_id + 1)
    result_df = dedupe_lines(
        documents(spark, texts), LineDedupConfig(min_similarity=1 - percent / 100)
    )
    removed_ids = {row.doc_id for row in result_df.collect() if row.removed_lines}
    assert removed_ids <= set().union(*duplicate_ids.values())
    for (num_words, edit_fn), ids in duplicate_ids.items():
        assert len(ids & removed_ids) >= (
            100 if num_words <= 3 or edit_fn is with_other_words else 90
        ), (num_words, edit_fn)


def test_seeds_match_across_blocks_and_passes(spark, monkeypatch):
    monkeypatch.setattr("martwright.llm.seeds._BLOCK_SEEDS", 16)
    monkeypatch.setattr("martwright.llm.seeds._SEEDS_PER_PASS", 4000)
    rng = random.Random(7)
    lines = [
        "page " + "".join(rng.choices("abc", k=rng.randint(5, 12))) for _ in range(200)
    ]
    edges = [
        (i, j)
        for i, j in combinations(range(len(lines)), 2)
        if edit_distance(lines[i], lines[j]) <= 0.15 * max(len(lines[i]), len(lines[j]))
    ]
    retained_ids = set(reference_components(range(len(lines)), edges).values())
    assert 50 < len(retained_ids) < 190
    assert {
        row.doc_id
        for row in drop_duplicate_lines(
            documents(spark, dict(enumerate(lines)))
        ).collect()
    } == retained_ids


@pytest.mark.usefixtures("like_a_cluster")
def test_retained_lines_match_brute_force(spark):
    rng = random.Random(2)
    # Include more variants of one line than fit in a single block, plus lines that differ only in word order.
    lines = [
        replace_words(
            generate_text("footer", 30), *rng.sample(range(30), n % 4), mark=f"{n}"
        )
        for n in range(280)
    ]
    lines += [
        " ".join(rng.sample(generate_text("shuffled", 12).split(), 12))
        for _ in range(5)
    ]
    lines += [generate_text(n % 40, 8) for n in range(75)]
    rng.shuffle(lines)

    normalised = [" ".join(words_of(line)) for line in lines]
    edges = [
        (i, j)
        for i, j in combinations(range(len(lines)), 2)
        if edit_distance(normalised[i], normalised[j])
        <= 0.15 * max(len(normalised[i]), len(normalised[j]))
    ]
    retained_ids = set(reference_components(range(len(lines)), edges).values())
    line_ids_by_doc = {
        start: range(start, start + 6) for start in range(0, len(lines), 6)
    }
    docs_df = documents(
        spark,
        {
            doc_id: "\n".join(lines[n] for n in line_ids)
            for doc_id, line_ids in line_ids_by_doc.items()
        },
    )
    expected = [
        (
            doc_id,
            "\n".join(lines[n] for n in line_ids if n in retained_ids),
            [n - doc_id for n in line_ids if n not in retained_ids],
        )
        for doc_id, line_ids in line_ids_by_doc.items()
    ]
    assert 45 < len(retained_ids) < 150
    assert_same_rows(dedupe_lines(docs_df).collect(), expected)


def test_simhash_distance_is_small_for_most_one_word_edits_and_large_for_unrelated_lines():
    lines = [generate_text(n, 40) for n in range(500)]
    hashes = fingerprints(lines)
    edited_hashes = fingerprints([replace_words(line, 7) for line in lines])
    assert (np.bitwise_count(hashes ^ edited_hashes) <= 3).mean() > 0.8
    assert np.bitwise_count(hashes[1:] ^ hashes[:-1]).min() > 12


@pytest.mark.parametrize(
    ("count", "tables"), [(0, 4), (10**8, 4), (10**10, 10), (10**12, 20)]
)
def test_pigeonhole_masks_tolerate_three_bit_differences_at_any_corpus_size(
    count, tables
):
    masks = np.array(pigeonhole_masks(3, count)).view(np.uint64)
    differences = np.array(
        [sum(1 << bit for bit in bits) for bits in combinations(range(64), 3)],
        np.uint64,
    )
    assert len(masks) == tables
    assert (differences[:, None] & masks == 0).any(axis=1).all()


def test_handles_edge_case_rows(spark):
    long_line = generate_text("long", 5000)
    rows = [
        (1, None),
        (2, ""),
        (3, "Home | About\n\n---\nhome, about"),
        (4, "HOME ABOUT\r\n\n---\nnews"),
    ]
    rows += [
        (None, "news"),
        *[(5, "twice\nnews")] * 2,
        (6, long_line),
        (7, replace_words(long_line, 10, 4990)),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    result_df = dedupe_lines(docs_df)
    assert collect_sorted(result_df, "doc_id text removed_lines") == [
        (None, "news", []),
        (1, None, []),
        (2, "", []),
        (3, "Home | About\n\n---", [3]),
        (4, "\n---\nnews", [0]),
        (5, "twice", [1]),
        (5, "twice", [1]),
        (6, long_line, []),
        (7, "", [0]),
    ]
    assert_clashing_columns_survive(result_df)

    deduped_df = drop_duplicate_lines(docs_df)
    assert (deduped_df.columns, collect_sorted(deduped_df, "doc_id")) == (
        docs_df.columns,
        [(None,), (3,), (4,), (5,), (5,), (6,)],
    )


def test_empty_input_returns_no_rows(spark):
    assert dedupe_lines(documents(spark, {})).collect() == []


def test_seed_shuffle_has_far_fewer_rows_than_input_lines(spark, monkeypatch):
    docs_df = documents(spark, {n: generate_text(n, 40) for n in range(500)})
    shuffled_row_counts = []
    original_repartition = type(docs_df).repartition

    def repartition_spy(df, *keys):
        if "tile" in keys:
            shuffled_row_counts.append(df.count())
        return original_repartition(df, *keys)

    monkeypatch.setattr(type(docs_df), "repartition", repartition_spy)
    link_by_seeds(docs_df, 0.85)
    assert 0 < sum(shuffled_row_counts) < 50


def test_repeated_line_is_sketched_once_per_slice():
    sketches = _sketch_lines(
        np.arange(200),
        pa.array([f"{generate_text(n, 8)}\nBack to top" for n in range(200)]),
        0.85,
    )
    assert len(set(sketches["node"])) == 201
    assert len(set(zip(sketches["node"], sketches["scale"]))) == len(sketches["node"])


def test_each_pass_reads_far_fewer_rows_than_input_lines(spark, monkeypatch):
    docs_df = documents(spark, {n: generate_text(n, 40) for n in range(500)})
    input_row_counts = []
    original_map_in_arrow = type(docs_df).mapInArrow

    def map_in_arrow_spy(df, func, schema):
        if schema.startswith("group"):
            input_row_counts.append(df.count())
        return original_map_in_arrow(df, func, schema)

    monkeypatch.setattr(type(docs_df), "mapInArrow", map_in_arrow_spy)
    link_by_seeds(docs_df, 0.85)
    assert 0 < max(input_row_counts) < 50
