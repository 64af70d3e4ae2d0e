"""Detect benchmark items in documents, even with changed numbers, names or units, using only DataFrame operations.

Documents and items are normalized to templates, so "Ann walks 3 km" and "Bob walks twelve miles" both become "<name>
walks <number> <unit>". Sliding windows (n-grams) of the templates are joined on their hash. A match counts only if
the document fills the slots consistently: where the item repeats a value, the document must also repeat one.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.steps import (
    apply_annotations,
    select_texts_with_id,
    join_texts,
    checkpoint_step,
)
from martwright.operators.rows import join_dimension

# Numbers that are commonly spelled out.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
""".split()
# Units of length, mass, volume, time, speed, currency and proportion. Matched only after a number, plurals included.
UNITS = """
    mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch foot feet ft yard mile
    mg g kg gram kilogram ton tonne ounce oz pound lb ml l liter litre cup pint quart gallon
    second sec minute min hour hr day week month year mph kph cent dollar euro yen rupee percent degree
""".split()
# Words that are capitalized because they start a sentence or question, and must not be masked as names.
SENTENCE_OPENERS = """
    The An This That These Those There It He She We They You His Her Their Each Every All If When After Before Then
    And But Or In On At For From To Of With By As What Which Who Where Why How Is Are Was Were Do Does Did Find
""".split()

_TOKEN_PATTERN = (
    r"[\p{L}\p{M}]+|\p{N}+(?:[.,]\p{N}+){0,8}|\p{Sc}(?=\p{N})|(?<=\p{N})[%\p{Sc}]"
)
# Broadcast the benchmark's window hashes only if it has at most this many windows.
_BROADCAST_WINDOWS = 2_000_000


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    Matching windows of ``window`` tokens must cover ``min_tokens`` of the item, or the whole item if it is shorter.
    Items shorter than ``min_item_tokens`` are skipped as too generic. A window with fewer than ``min_plain_words``
    non-placeholder tokens is too unspecific as a template, so its values must match too. ``min_consistency`` is the
    fraction of the item's repeated slot values that the document must also repeat.
    """

    window: int = 8
    min_tokens: int = 13
    min_item_tokens: int = 5
    min_plain_words: int = 3
    min_consistency: float = 0.6


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) that it contains.

    The output has both ids, ``matched_tokens``, ``coverage`` (the matched fraction of the item) and
    ``reparameterised`` (whether any slot value differs). Punctuation, whitespace and line breaks are ignored, and
    all-uppercase or all-lowercase copies are also detected.

    Texts are searched in full, regardless of length. In both inputs, null or empty texts and rows with a null id
    never match, and duplicate rows count once.
    """
    item_windows = _build_benchmark_windows(benchmark, rule)
    doc_windows = _find_candidate_windows(select_texts_with_id(docs), item_windows)
    matches = doc_windows.select(
        "doc_id", "position", "values", _window_join_key(rule)
    ).join(item_windows, "key")
    match_stats = (
        _aggregate_alignments(matches)
        .filter(F.col("consistency") >= rule.min_consistency)
        .withColumn("place", F.explode("tokens.place"))
        .groupBy("doc_id", "item_id", "item_tokens")
        .agg(
            F.size(F.collect_set("place")).alias("matched_tokens"),
            F.max("reparameterised").alias("reparameterised"),
        )
    )
    contaminated = match_stats.filter(
        F.col("matched_tokens") >= F.least("item_tokens", F.lit(rule.min_tokens))
    )
    coverage = (F.col("matched_tokens") / F.col("item_tokens")).alias("coverage")
    return contaminated.select(
        "doc_id", "item_id", "matched_tokens", coverage, "reparameterised"
    )


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, matched item count ``n_items`` and longest match, if any."""
    longest_match = F.max_by(
        F.struct("*"), F.struct("matched_tokens", "item_id")
    ).alias("leak")
    doc_stats = (
        find_contamination(docs, benchmark, rule)
        .groupBy("doc_id")
        .agg(F.count("*").alias("items"), longest_match)
    )

    def build_report_columns(stats: Column) -> dict[str, Column]:
        return {
            "contaminated": stats.isNotNull(),
            "n_items": F.coalesce(stats["items"], F.lit(0)),
            "item_id": stats["leak"]["item_id"],
            "matched_tokens": F.coalesce(stats["leak"]["matched_tokens"], F.lit(0)),
            "coverage": F.coalesce(stats["leak"]["coverage"], F.lit(0.0)),
            "reparameterised": F.coalesce(
                stats["leak"]["reparameterised"], F.lit(False)
            ),
        }

    return apply_annotations(docs.select("doc_id"), doc_stats, build_report_columns)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving all columns."""
    contaminated_ids = checkpoint_step(
        find_contamination(docs, benchmark, rule).select("doc_id").distinct()
    )
    return docs.join(contaminated_ids, "doc_id", "left_anti")


def mask_tokens(values: Column) -> Column:
    """Replace numbers, names and units in a token array with placeholders, and lowercase all other tokens."""
    text = F.concat(F.lit(" "), F.concat_ws(" ", values), F.lit(" "))
    non_name_pattern = "|".join([*SENTENCE_OPENERS, *map(str.capitalize, NUMBER_WORDS)])
    text = F.lower(
        F.regexp_replace(
            text, rf" (?=\p{{Lu}}\p{{Ll}})(?!(?:{non_name_pattern}) )[^ ]+", " <name>"
        )
    )
    text = F.regexp_replace(
        text, rf" (?:\p{{N}}[^ ]*|{'|'.join(NUMBER_WORDS)})(?= )", " <number>"
    )
    text = F.regexp_replace(
        text,
        rf" (?:[%\p{{Sc}}]|(?<=<number> )(?:{'|'.join(UNITS)})(?:e?s)?(?= ))",
        " <unit>",
    )
    return F.split(F.trim(text), " ")


def _build_templates(texts: DataFrame) -> DataFrame:
    tokenized = texts.withColumn(
        "values", F.regexp_extract_all("text", F.lit(_TOKEN_PATTERN), 0)
    ).drop("text")
    return tokenized.withColumn("template", mask_tokens(F.col("values")))


def _sliding_windows(templates: DataFrame) -> DataFrame:
    """Explode into windows of ``width`` tokens, each with a 1-based ``position``, ``values``, ``template`` and ``hash``."""
    # Referencing both arrays in the generator makes Spark evaluate them once per text rather than once per window.
    last_start = F.least(F.size("template"), F.size("values")) - F.col("width") + 1
    exploded = templates.withColumn(
        "position", F.explode(F.when(last_start >= 1, F.sequence(F.lit(1), last_start)))
    )
    windows = exploded.withColumns(
        {name: F.slice(name, "position", "width") for name in ("template", "values")}
    )
    return windows.withColumn("hash", F.xxhash64("template"))


def _build_benchmark_windows(
    benchmark: DataFrame, rule: ContaminationConfig
) -> DataFrame:
    # Name detection relies on capitalization, so add a lowercase variant to match copies that have lost their casing.
    case_variants = F.explode(F.array("text", F.lower("text"))).alias("text")
    items = (
        _build_templates(
            benchmark.filter(F.isnotnull("item_id")).select("item_id", case_variants)
        )
        .withColumn("item_tokens", F.size("values"))
        .filter(F.col("item_tokens") >= rule.min_item_tokens)
        .withColumn("width", F.least("item_tokens", F.lit(rule.window)))
    )
    windows = _sliding_windows(items).select("*", _window_join_key(rule))
    column_renames = {
        name: f"item_{name}" for name in ("position", "template", "values")
    }
    return checkpoint_step(windows.withColumnsRenamed(column_renames).distinct())


def _find_candidate_windows(texts: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return candidate document windows, prefiltered by hash to avoid shuffling the values of all the others.

    For a typical benchmark, a broadcast semi-join filters the windows as they are generated. A larger benchmark is
    joined on the hashes alone, and only documents with a match are read again.
    """
    # Safe to collect: at most one row per width, up to the configured window size.
    counts_by_width = dict(item_windows.groupBy("width").count().collect())
    widths = F.explode(F.lit(sorted(counts_by_width)).cast("array<int>"))
    hashes = item_windows.select("hash").distinct()

    def build_windows(df: DataFrame) -> DataFrame:
        return _sliding_windows(_build_templates(df).withColumn("width", widths))

    if sum(counts_by_width.values()) <= _BROADCAST_WINDOWS:
        return build_windows(texts).join(F.broadcast(hashes), "hash", "left_semi")
    candidate_ids = (
        join_dimension(build_windows(texts), hashes, "hash", "left_semi")
        .select("doc_id")
        .distinct()
    )
    return build_windows(
        join_texts(texts, checkpoint_step(candidate_ids), "doc_id", "left_semi")
    )


def _window_join_key(rule: ContaminationConfig) -> Column:
    """Return a window's join key: the template hash, or the hash of its values if it is mostly placeholders.

    Without this fallback, every sequence of numbers in the corpus would join with every one in the benchmark.
    """
    plain_word_count = F.size(
        F.filter("template", lambda token: ~_is_placeholder(token))
    )
    values_hash = F.xxhash64(F.lower(F.concat_ws(" ", "values")))
    return (
        F.when(plain_word_count >= rule.min_plain_words, F.col("hash"))
        .otherwise(values_hash)
        .alias("key")
    )


def _is_placeholder(token: Column) -> Column:
    return token.startswith("<")


def _aggregate_alignments(matches: DataFrame) -> DataFrame:
    """Group matching windows by document, item and alignment offset, and compare their slot values.

    Each group has at most two rows per item window.
    """
    token_pairs = F.transform(
        "item_template",
        lambda token, index: F.struct(
            (F.col("item_position") + index).alias("place"),
            _is_placeholder(token).alias("is_slot"),
            F.lower(F.get("item_values", index)).alias("original"),
            F.lower(F.get("values", index)).alias("found"),
        ),
    )
    alignments = matches.groupBy(
        "doc_id", "item_id", "item_tokens", F.col("position") - F.col("item_position")
    ).agg(F.array_distinct(F.flatten(F.collect_set(token_pairs))).alias("tokens"))
    slots = F.filter("tokens", lambda token: token["is_slot"])
    substitutions = F.array_distinct(
        F.transform(slots, lambda slot: F.array(slot["original"], slot["found"]))
    )
    repeat_count = F.size(slots) - F.size(F.array_distinct(slots["original"]))
    return alignments.withColumns(
        {
            "consistency": F.coalesce(
                F.try_divide(F.size(slots) - F.size(substitutions), repeat_count),
                F.lit(1.0),
            ),
            "reparameterised": F.exists(
                slots, lambda slot: slot["original"] != slot["found"]
            ),
        }
    )
