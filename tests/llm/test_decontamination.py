import pytest
from pyspark.sql import functions as F

from martwright.llm import decontamination
from martwright.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_contamination,
    mask_tokens,
)
from tests.llm.support import (
    assert_clashing_columns_survive,
    documents,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import collect_sorted

pytestmark = pytest.mark.usefixtures("without_python_workers")

QUESTION_TEMPLATE = "{} walks {} every morning to meet {} at the old mill. How far does {} walk in {} days?"
BENCHMARK_ITEMS = {
    1: QUESTION_TEMPLATE.format("Alice", "3 km", "Bruno", "Alice", "12"),
    2: generate_text("essay", 60),
    3: "name the capital of that country",
    4: "yes or no",
    5: "1 1 2 3 5 8 13 21 34 55 89 144 233 377",
}


def benchmark(spark, items):
    return table(spark, "item_id long, text string", items)


@pytest.fixture(params=[0, 1000], ids=["shuffled", "broadcast"])
def either_join(request, monkeypatch):
    monkeypatch.setattr(decontamination, "_BROADCAST_WINDOWS", request.param)


def test_masks_numbers_names_and_units(spark):
    tokens = "How many Éva Twelve miles 1,200.5 % second MILES $ 3 m m".split()
    expected = "how many <name> <number> <unit> <number> <unit> second miles <unit> <number> <unit> m".split()
    assert spark.range(1).select(mask_tokens(F.lit(tokens))).first()[0] == expected


@pytest.mark.usefixtures("either_join", "like_a_cluster")
def test_detects_verbatim_and_reparameterised_items(spark):
    essay_words = BENCHMARK_ITEMS[2].split()
    passages = {
        1: BENCHMARK_ITEMS[1],
        2: QUESTION_TEMPLATE.format("Zoë", "seven miles", "Kim", "Zoë", "4.5"),
        3: BENCHMARK_ITEMS[1].upper().replace(" ", " |\n"),
        4: BENCHMARK_ITEMS[1].lower(),
        5: " ".join([*essay_words[:30], "inserted", *essay_words[30:]]),
        6: " ".join(essay_words[20:33]),
        7: BENCHMARK_ITEMS[3],
        8: BENCHMARK_ITEMS[5],
        # The remaining passages must not be flagged as contaminated.
        10: QUESTION_TEMPLATE.format("Zoë", "7 km", "Kim", "Omar", "4"),
        11: " ".join(essay_words[20:32]),
        12: BENCHMARK_ITEMS[4],
        13: "7 7 9 4 6 2 10 11 12 14 15 16 17 18",
        14: " ".join(reversed(essay_words)),
    }
    docs_df = documents(
        spark,
        {
            n: f"{generate_text(n, 20)} {passage} {generate_text(-n, 20)}"
            for n, passage in passages.items()
        },
    )
    assert collect_sorted(
        find_contamination(docs_df, benchmark(spark, BENCHMARK_ITEMS.items())),
        "doc_id item_id coverage reparameterised",
    ) == [
        (1, 1, 1, False),
        (2, 1, 1, True),
        (3, 1, 1, False),
        (4, 1, 1, False),
        (5, 2, 1, False),
        (6, 2, 13 / 60, False),
        (7, 3, 1, False),
        (8, 5, 1, False),
    ]


@pytest.mark.usefixtures("either_join")
def test_handles_edge_case_rows(spark):
    edge_case_items = [(1, BENCHMARK_ITEMS[1]), (8, None), (9, ""), (None, "a " * 20)]
    items_df = with_clashing_columns(
        benchmark(spark, [*BENCHMARK_ITEMS.items(), *edge_case_items])
    )
    two_item_text = f"{BENCHMARK_ITEMS[1]} {BENCHMARK_ITEMS[2]}"
    rows = [
        (1, None),
        (2, ""),
        (3, "a " * 20),
        (None, BENCHMARK_ITEMS[1]),
        (4, two_item_text),
        (4, two_item_text),
    ]
    docs_df = with_clashing_columns(
        documents(
            spark, [*rows, (5, f"{generate_text('long', 60_000)} {BENCHMARK_ITEMS[3]}")]
        )
    )
    assert collect_sorted(
        contamination_report(docs_df, items_df),
        "doc_id contaminated n_items item_id matched_tokens",
    ) == [
        *((doc_id, False, 0, None, 0) for doc_id in (None, 1, 2, 3)),
        (4, True, 2, 2, 60),
        (4, True, 2, 2, 60),
        (5, True, 1, 3, 6),
    ]
    clean_df = drop_contaminated(docs_df, items_df)
    assert collect_sorted(clean_df, "doc_id") == [(None,), (1,), (2,), (3,)]
    assert_clashing_columns_survive(clean_df)


def test_empty_inputs_return_no_contamination(spark):
    assert (
        find_contamination(
            documents(spark, BENCHMARK_ITEMS), benchmark(spark, [])
        ).collect()
        == []
    )
    assert (
        contamination_report(
            documents(spark, {}), benchmark(spark, BENCHMARK_ITEMS.items())
        ).collect()
        == []
    )
