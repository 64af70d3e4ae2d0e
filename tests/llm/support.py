"""Small test corpora and brute-force reference implementations. All texts, names and chat turns are synthetic."""

import random
import re
from collections.abc import Hashable, Iterable, Mapping, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession

from martwright.operators.rows import create_literal_df
from tests.support import assert_same_rows

_LETTERS = "abcdefghijklmnopqrstuvwxyzéñ"
# Column names that the operators use internally and that could collide with a caller's columns.
CLASHING_NAMES = "node group content labels hash start position values block part _findings _FINDINGS_ a.b".split()


def generate_text(seed: Hashable, num_words: int) -> str:
    """Generate random words. Texts with different seeds have almost no words in common."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_LETTERS, k=rng.randint(3, 9))) for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, mark: str = "x") -> str:
    """Return the text with `mark` appended to the words at the given positions."""
    return " ".join(
        word + mark * (position in positions)
        for position, word in enumerate(text.split(" "))
    )


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return create_literal_df(spark, schema, rows).repartition(3)


def documents(
    spark: SparkSession, texts: Mapping[int, str | None] | Iterable[tuple]
) -> DataFrame:
    return table(
        spark,
        "doc_id long, text string",
        texts.items() if isinstance(texts, Mapping) else texts,
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CLASHING_NAMES))


def assert_clashing_columns_survive(result_df: DataFrame) -> None:
    assert {row[name] for row in result_df.collect() for name in CLASHING_NAMES} == {
        "mine"
    }


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def jaccard(left: str | None, right: str | None) -> float:
    left_shingles, right_shingles = (
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        for words in map(words_of, (left, right))
    )
    return len(left_shingles & right_shingles) / max(
        len(left_shingles | right_shingles), 1
    )


def reference_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def expected_duplicate_clusters(
    ids: Iterable[int], edges: Sequence[tuple[int, int]]
) -> list[tuple]:
    """Return an (ID, degree, component ID, kept flag) tuple for each ID."""
    components = reference_components(ids, edges)
    return [
        (node, sum(node in edge for edge in edges), root, root == node)
        for node, root in components.items()
    ]


def assert_matches_duckdb(
    result_df: DataFrame, data_dir: str, table_name: str, query: str
) -> None:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
        expected = connection.sql(query)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df.collect(), expected.fetchall())
