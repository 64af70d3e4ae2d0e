import random
from itertools import combinations
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from martwright.llm import edits, lines
from martwright.llm.tiles import Tile, _iter_tiles
from tests.llm.support import generate_text, replace_words, reference_components


def reference_edit_distance(left, right):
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
    return row[-1]


def test_batched_edit_distances_match_reference():
    rng = random.Random(1)
    texts = [
        "",
        "a" * 70,
        *("".join(rng.choices("abж\0", k=rng.randint(0, 40))) for _ in range(30)),
    ]
    for text in texts:
        assert edits.edit_distances(texts, text).tolist() == [
            reference_edit_distance(other, text) for other in texts
        ]


def test_unrelated_lines_in_a_tile_skip_pairwise_comparison():
    texts = [generate_text(seed, 80) for seed in range(60)]
    texts.append(replace_words(texts[0], 3, 70))
    columns = {
        "form": np.array(texts, object),
        "characters": np.array([*map(len, texts)]),
        "side": np.zeros(61),
    }
    with mock.patch.object(
        lines, "are_similar", wraps=lines.are_similar
    ) as similarity_spy:
        ((left, right),) = lines._find_edit_distance_edges(
            Tile(columns, slice(0, 61)), lines.LineDedupConfig()
        )
    assert (left.tolist(), right.tolist()) == ([0], [60])
    assert similarity_spy.call_count < 2 * len(texts)


def test_scattered_word_edits_match_without_full_distance_matrix():
    words = generate_text("scattered", 120).split()
    edited_words = [
        ("" if position % 20 else "2025") if position % 10 == 0 else word
        for position, word in enumerate(words)
    ]
    with mock.patch.object(
        edits, "edit_distances", wraps=edits.edit_distances
    ) as distance_spy:
        assert edits.are_similar(
            " ".join(words), " ".join(filter(None, edited_words)), 0.85
        )
    assert all(
        len(call.args[1]) < len(" ".join(words)) / 3
        for call in distance_spy.call_args_list
    )


@pytest.mark.parametrize("threshold", [0.0, 0.5, 0.75, 0.85, 0.95, 1.0])
def test_similarity_fast_paths_match_exact_edit_distance(threshold):
    rng, texts = random.Random(4), ["", " ", "a"]
    for num_words in (1, 3, 10, 30):
        line = generate_text(num_words, num_words)
        max_edits = int(len(line) * (1 - threshold) + 1e-6)
        texts += [
            line,
            line[max_edits:],
            line[max_edits + 1 :],
            "ж" * (max_edits // 2) + line[: len(line) - max_edits // 2],
        ]
        for num_edits in (max_edits // 2, max_edits, max_edits + 1):
            characters = list(line)
            for position in rng.sample(range(len(line)), min(num_edits, len(line))):
                characters[position] = rng.choice(["", " ", "ж", line[position] + " "])
            texts.append("".join(characters))
    for index, text in enumerate(texts):
        max_lengths = np.maximum([*map(len, texts)], max(len(text), 1))
        expected = (
            max_lengths - edits.edit_distances(texts, text)
        ) / max_lengths >= threshold
        assert [
            edits.are_similar(text, other, threshold) for other in texts
        ] == expected.tolist()


def test_upper_bounds_never_underestimate_and_are_exact_for_small_distances():
    rng = random.Random(8)
    pairs = [("", ""), ("", "ab"), ("ab", "")]
    for _ in range(1500):
        # Generate a synthetic text and apply random edits to it.
        text = rng.choices("abcdж\0", k=rng.choice([1, 5, 40, 70, 300]))
        edited = list(text)
        for _ in range(rng.choice([0, 1, 2, 20, 90])):
            position, (num_deleted, num_inserted) = rng.randint(
                0, len(edited)
            ), rng.choices([0, 1, 30, 61], [9, 9, 1, 1], k=2)
            edited[position : position + num_deleted] = rng.choices(
                "abж\0", k=num_inserted
            )
        pairs.append(("".join(text), "".join(edited)))
    distances = np.array([edits.edit_distance(*pair) for pair in pairs])
    for sides in (np.array(pairs, object).T, np.array(pairs, object).T[::-1]):
        bounds = edits.edit_distance_upper_bounds(*sides)
        assert (bounds >= distances).all()
        assert (bounds == distances)[distances < 62].all()
    assert (
        edits.edit_distance_upper_bounds(
            *np.array([["a" * 3000], ["a" * 2999]], object)
        )[0]
        >= 1
    )


def test_tile_without_near_duplicates_skips_per_line_similarity_checks():
    texts = [generate_text(seed, 80) for seed in range(60)]
    columns = {
        "form": np.array(texts, object),
        "characters": np.array([*map(len, texts)]),
        "side": np.zeros(60),
    }
    with mock.patch.object(
        lines, "are_similar", wraps=lines.are_similar
    ) as similarity_spy:
        assert not list(
            lines._find_edit_distance_edges(
                Tile(columns, slice(0, 60)), lines.LineDedupConfig()
            )
        )
    assert similarity_spy.call_count < 10


def test_small_near_duplicate_groups_are_verified_in_one_batch():
    texts = [
        text
        for seed in range(50)
        for text in (
            generate_text(seed, 60),
            replace_words(generate_text(seed, 60), 3, 30),
        )
    ]
    texts[-1] = generate_text("unrelated", 60)
    tile_columns = {
        "node": np.arange(100),
        "group": np.arange(100) // 2,
        "tile": np.zeros(100),
        "side": np.zeros(100),
    }
    batch = pa.record_batch(
        tile_columns | {"form": texts, "characters": [*map(len, texts)]}
    )
    config = lines.LineDedupConfig()
    with mock.patch.object(
        lines, "are_similar", wraps=lines.are_similar
    ) as similarity_spy:
        tiles = _iter_tiles([lines._with_chained_flag(batch, config)])
        matched_nodes = [
            node
            for tile in tiles
            for _, right in lines._find_edit_distance_edges(tile, config)
            for node in tile["node"][right]
        ]
    assert matched_nodes == list(range(1, 98, 2))
    assert similarity_spy.call_count <= 1


def test_lines_with_common_suffix_are_rejected_without_full_distance_matrices():
    texts = [
        f"{generate_text(seed, 25)} {generate_text('footer', 60)}" for seed in range(60)
    ]
    texts.append(replace_words(texts[0], 3, 70))
    columns = {
        "form": np.array(texts, object),
        "characters": np.array([*map(len, texts)]),
        "side": np.zeros(61),
    }
    with mock.patch.object(
        edits, "edit_distances", wraps=edits.edit_distances
    ) as distance_spy:
        ((left, right),) = lines._find_edit_distance_edges(
            Tile(columns, slice(0, 61)), lines.LineDedupConfig()
        )
    assert (left.tolist(), right.tolist()) == ([0], [60])
    assert sum(len(call.args[0]) for call in distance_spy.call_args_list) < len(texts)


@pytest.mark.parametrize(
    "letters", ["ab", "abcdж\0😀", "".join(map(chr, range(0x4E00, 0x6E00)))], ids=len
)
def test_bounded_edit_distances_are_exact_within_limit_and_capped_above_it(letters):
    rng = random.Random(9)
    texts = ["", "", "", "ab", "ab", ""]
    for _ in range(400):
        # Generate a synthetic text and apply random edits to it.
        text = rng.choices(letters, k=rng.choice([1, 5, 63, 64, 65, 128, 129, 400]))
        edited = list(text)
        for _ in range(rng.choice([0, 1, 2, 8, 30])):
            position, (num_deleted, num_inserted) = rng.randint(
                0, len(edited)
            ), rng.choices([0, 1, 30, 90], [9, 9, 1, 1], k=2)
            edited[position : position + num_deleted] = rng.choices(
                letters, k=num_inserted
            )
        texts += rng.sample(["".join(text), "".join(edited)], 2)
    texts, left = np.array(texts, object), np.arange(0, len(texts), 2)
    distances = np.array([*map(edits.edit_distance, texts[left], texts[left + 1])])
    for max_edits in (
        distances,
        (distances - 1).clip(0),
        distances // 2,
        distances + 70,
        np.full(len(left), 3),
    ):
        assert (
            edits.bounded_edit_distances(texts, left, left + 1, max_edits).tolist()
            == np.minimum(distances, max_edits + 1).tolist()
        )


@pytest.mark.parametrize("batch_rows", [7, 100, 1000])
def test_tile_components_match_brute_force_for_any_batch_size(batch_rows):
    rng = random.Random(3)
    config = lines.LineDedupConfig()
    groups = np.repeat(np.arange(9), [3, 40, 1, 2, 60, 5, 30, 2, 20])
    texts = [
        replace_words(
            generate_text(group, 10 + 4 * group),
            *rng.sample(range(10 + 4 * group), 2 + group),
            mark="xyzw",
        )
        for group in groups.tolist()
    ]
    nodes = list(range(len(texts)))
    zeros = np.zeros(len(texts))
    expected_edges = [
        (i, j)
        for i, j in combinations(nodes, 2)
        if groups[i] == groups[j]
        and edits.are_similar(texts[i], texts[j], config.min_similarity)
    ]
    tile_columns = {"node": nodes, "group": groups, "tile": zeros, "side": zeros}
    batches = pa.table(
        tile_columns | {"form": texts, "characters": [*map(len, texts)]}
    ).to_batches(batch_rows)
    actual_edges = [
        edge
        for tile in _iter_tiles(
            lines._with_root_offsets(batch, config) for batch in batches
        )
        for left, right in lines._find_edit_distance_edges(tile, config)
        for edge in zip(tile["node"][left], tile["node"][right])
    ]
    assert 12 < len(set(reference_components(nodes, expected_edges).values())) < 100
    assert reference_components(nodes, actual_edges) == reference_components(
        nodes, expected_edges
    )
