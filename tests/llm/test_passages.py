import pytest

from martwright.llm.minhash import collision_probability
from martwright.llm.passages import PassageDedupConfig, dedupe_passages
from tests.llm.support import (
    assert_clashing_columns_survive,
    documents,
    jaccard,
    generate_text,
    replace_words,
    with_clashing_columns,
    words_of,
)
from tests.support import collect_sorted


def clean_and_verify_spans(spark, texts):
    """Return deduplicated texts by ID, asserting that `removed_spans` and `removed_chars` match the removed text."""
    rows = dedupe_passages(documents(spark, texts)).collect()
    for row in rows:
        text = texts[row.doc_id]
        for start, end in reversed(row.removed_spans):
            text = text[:start] + text[end:]
        assert (row.text, row.removed_chars) == (
            text,
            len(texts[row.doc_id]) - len(text),
        )
    return {row.doc_id: row.text for row in rows}


@pytest.mark.usefixtures("like_a_cluster")
def test_keeps_only_first_of_transitively_similar_paragraphs(spark):
    # Changing a word in the middle leaves no span long enough for an exact match.
    first, second, third = (
        replace_words(generate_text("paragraph", 60), *positions)
        for positions in ([25], [], [35])
    )
    below_threshold = replace_words(second, 20, 30, mark="y")
    assert (
        min(jaccard(first, second), jaccard(second, third))
        >= 0.8
        > jaccard(first, third)
    )
    assert 0.6 < jaccard(second, below_threshold) < 0.8
    paragraphs = {1: first, 2: third, 3: second, 4: below_threshold}
    texts = {
        doc_id: f"Ünï {doc_id}\n{text}\n{doc_id} end"
        for doc_id, text in paragraphs.items()
    }
    assert clean_and_verify_spans(spark, texts) == texts | {
        2: "Ünï 2\n\n2 end",
        3: "Ünï 3\n\n3 end",
    }


def test_removes_edited_passage_spanning_short_lines_regardless_of_prefix(spark):
    first = generate_text("first", 30)
    second = generate_text("second", 30)
    edited = f"{replace_words(first, 29)}\n{second}"
    prefixes = {
        2: "",
        3: "A heading\n",
        4: f"{generate_text('lead', 25)}\n\n",
        5: f"{generate_text('long lead', 70)}\n",
    }
    texts = {1: f"{first}\n{second}"} | {
        doc_id: f"{prefix}{edited}\nend {doc_id}" for doc_id, prefix in prefixes.items()
    }
    assert jaccard(texts[1], edited) >= 0.8
    assert clean_and_verify_spans(spark, texts) == texts | {
        doc_id: f"{prefix}\nend {doc_id}" for doc_id, prefix in prefixes.items()
    }


def test_partially_duplicated_list_keeps_unique_items(spark):
    items = [generate_text(("item", n), 3) for n in range(100)]
    result = clean_and_verify_spans(
        spark, {1: "\n".join(items[:30]), 2: "\n".join(items)}
    )
    assert items[15] not in result[2]
    assert result[2].endswith("\n".join(items[32:]))


def test_removes_fifty_word_duplicates_at_any_offset_and_keeps_those_under_forty(spark):
    def make_document_text(doc_id, passage):
        return f"{generate_text(('before', doc_id), 30 + doc_id % 7)} {passage} {generate_text(('after', doc_id), 30)}"

    passages = {
        n: generate_text(("passage", n), 50 if n < 30 else 39) for n in range(40)
    }
    texts = {n: make_document_text(n, passage) for n, passage in passages.items()}
    texts |= {
        100 + n: make_document_text(100 + n, passage.upper().replace(" ", ",\n", 20))
        for n, passage in passages.items()
    }
    result = clean_and_verify_spans(spark, texts)
    assert {doc_id for doc_id in texts if result[doc_id] != texts[doc_id]} == set(
        range(100, 130)
    )
    for doc_id in range(100, 130):
        surrounding_words = words_of(make_document_text(doc_id, ""))
        assert [
            word for word in words_of(result[doc_id]) if word in surrounding_words
        ] == surrounding_words
        assert len(words_of(result[doc_id])) <= len(surrounding_words) + 10


def test_handles_edge_case_rows(spark):
    shared_text = generate_text("shared", 55)
    long_text = generate_text("long", 40_000)
    repetitive_text = "la " * 500
    rows = [
        (1, None),
        (2, ""),
        (3, "short"),
        (4, "short"),
        (None, shared_text),
        (5, repetitive_text),
    ]
    rows += [(6, f"{long_text}\n{shared_text}\n{shared_text}")] * 2 + [
        (7, f"{shared_text}."),
        (7, f"{shared_text}."),
        (8, repetitive_text),
    ]
    result_df = dedupe_passages(with_clashing_columns(documents(spark, rows)))
    assert collect_sorted(result_df, "doc_id text") == [
        rows[4],
        *rows[:4],
        *rows[5:8],
        (7, "."),
        (7, "."),
        (8, " "),
    ]
    assert collect_sorted(result_df.filter("shares_passages"), "doc_id") == [
        (5,),
        (6,),
        (6,),
        (7,),
        (7,),
        (8,),
    ]
    assert_clashing_columns_survive(result_df)


def test_empty_input_returns_no_rows(spark):
    assert clean_and_verify_spans(spark, {}) == {}


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.8, 0.995), (0.5, 0.9), (0.95, 0.9999)]
)
def test_banding_uses_fewest_bands_that_meet_target_recall(threshold, recall):
    bands, rows_per_band = PassageDedupConfig(
        threshold=threshold, recall=recall
    ).banding()
    assert bands * rows_per_band <= 128
    assert (
        collision_probability(threshold, rows_per_band, bands)
        >= recall
        > collision_probability(threshold, rows_per_band, bands - 1)
    )
