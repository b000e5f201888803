"""Tests for detecting verbatim and re-parameterised benchmark items. All questions are synthetic."""

from __future__ import annotations

import re

import pytest

from tests.llm.corpora import documents
from tests.support import NO_BROADCAST, assert_same_rows, get_executed_plan, create_df
from tillhouse.llm import bloom
from tillhouse.llm.decontamination import Decontaminator
from tillhouse.runtime import session_settings

QUESTION = (
    "{0} walks {2} {3} to the market and meets {1} there. Then {1} walks {4} {3} back home with {5}. "
    "How far did {5} walk in total on that trip?"
)
ORIGINAL = QUESTION.format("Alice", "Bruno", 3, "miles", "two", "Alice")
LONGER_VALUES = QUESTION.format(
    "Mary Jane", "Li Wei", "forty-two", "km", "3/4", "Mary Jane"
)
SHORT = "name the largest moon of jupiter"
ALL_SLOTS = "Add 17, 23, 41, 58, 60, 72, 85, 99 and 104."
ITEMS = [
    (1, ORIGINAL),
    (1, ORIGINAL),
    (2, SHORT),
    (3, ALL_SLOTS),
    (4, "of the"),
    (5, None),
    (6, ""),
]
FILLER = "nothing of the sort is asked in this part of the page. "

# Maps each doc_id to its text and its expected matches, as {item_id: changed_slots}.
CASES = {
    1: (FILLER + ORIGINAL + " " + FILLER, {1: 0}),
    2: (ORIGINAL.upper().replace(" ", "\n"), {1: 0}),
    3: (QUESTION.format("Zoé", "Kim", "1,250.5", "km", 7, "Zoé"), {1: 9}),
    4: (QUESTION.format("Zoé", "Kim", 5, "km", 7, "Omar"), {}),
    5: (QUESTION.format("Kim", "Kim", 5, "km", 7, "Kim"), {}),
    6: (
        " ".join(
            QUESTION.format(name, "Bruno", 3, "miles", "two", name)
            for name in ("Kim", "Omar")
        ),
        {1: 3},
    ),
    7: (FILLER * 3000 + SHORT.title() + "?", {2: 0}),
    8: (f"{ALL_SLOTS} {SHORT}", {2: 0, 3: 0}),
    9: ("Room 1, 2, 3, 4, 5, 6, 7, 8 and 9.", {}),
    10: ("How far did Napoleon walk in total on that campaign?", {}),
    11: (" ".join(ORIGINAL.split()[:14]), {1: 0}),
    12: (FILLER, {}),
    13: ("", {}),
    14: (None, {}),
    15: (LONGER_VALUES, {1: 9}),
    16: (
        QUESTION.format("Mary Jane", "Li Wei", "forty-two", "km", "3/4", "Omar Ali"),
        {},
    ),
    17: (QUESTION.format("Li Wei", "Li Wei", "forty-two", "km", "3/4", "Li Wei"), {}),
    18: ("Weekly Puzzle: " + QUESTION.format("Zoé", "Kim", 5, "km", 7, "Zoé"), {1: 9}),
    19: ("Weekly Puzzle: " + ORIGINAL, {1: 0}),
}


@pytest.fixture
def docs(spark):
    rows = [(doc_id, text) for doc_id, (text, _) in CASES.items()]
    return documents(spark, [*rows, rows[0], (None, ORIGINAL)])


@pytest.fixture
def benchmark(spark):
    return create_df(spark, ITEMS, "item_id BIGINT, text STRING")


@pytest.mark.parametrize(
    "decontaminator", [Decontaminator(), Decontaminator(broadcast_tokens=0)]
)
def test_reports_only_verbatim_matches_and_consistent_variants(
    spark, docs, benchmark, decontaminator
):
    with session_settings(spark, NO_BROADCAST):
        report = decontaminator.report(docs, benchmark).collect()
    actual = {
        row.doc_id: {match.item_id: match.changed_slots for match in row.matches}
        for row in report
    }
    assert actual == {
        None: {},
        **{doc_id: items for doc_id, (_, items) in CASES.items()},
    }
    assert len(report) == docs.count()
    assert all(row.contaminated == bool(row.matches) for row in report)
    (full_match,) = next(row.matches for row in report if row.doc_id == 1)
    assert (
        full_match.coverage,
        full_match.consistency,
        full_match.first_token,
        full_match.last_token,
    ) == (1, 1, 13, 42)


def test_multi_token_slot_matches_shorter_value_and_counts_as_one_token(spark):
    sum_template = "what is the sum of {} and then what is left after you halve it"
    items = [
        (1, LONGER_VALUES),
        (2, sum_template.format(", ".join(map(str, range(40))))),
    ]
    texts = [
        ORIGINAL,
        sum_template.format("5, 6"),
        "what is the sum of 5 and then some",
    ]
    matches_df = Decontaminator().matches(
        documents(spark, enumerate(texts)),
        create_df(spark, items, "item_id BIGINT, text STRING"),
    )
    assert_same_rows(
        matches_df.drop("changed_slots"),
        [(0, 1, 1.0, 1.0, 1, 30), (1, 2, 1.0, 1.0, 1, 16)],
    )


@pytest.mark.parametrize(
    "decontaminator", [Decontaminator(), Decontaminator(broadcast_tokens=0)]
)
def test_detects_reparameterised_slot_heavy_questions(spark, decontaminator):
    speed_template = "{} drives {} miles in {} hours and {} miles in {} hours. What is his average speed?"
    gift_template = "{0} gives {1} {2} dollars and {3} gives {4} {5} cents."
    weight_template = "what is the total weight of {0} kg, {1} kg, {0} kg, {2} kg, {1} kg, {2} kg, {0} kg"
    items = [
        speed_template.format("Tom", 60, 2, 90, 3),
        "What is 15% of 80?",
        gift_template.format("Tom", "Ann", 5, "Ann", "Tom", 30),
        weight_template.format(1, 2, 3),
        ALL_SLOTS,
    ]
    variants = [
        speed_template.format("Ann", 80, 4, 50, 5),
        "What is 20% of 45?",
        gift_template.format("Kim", "Omar", 7, "Omar", "Kim", 20),
        weight_template.format(2, 3, 1),
        "Add 1, 2, 3, 4, 5, 6, 7, 8 and 9.",
    ]
    non_matches = [
        "Ann drives 80 miles in 4 hours and 50 miles in 5 hours on most days.",
        "What is 20% of nothing?",
        gift_template.format("Kim", "Omar", 7, "Lea", "Zoé", 20),
        "Kim gives Omar 7 dollars and Omar gives Kim a hug.",
    ]
    docs = documents(
        spark, enumerate(f"{FILLER}{text} {FILLER}" for text in variants + non_matches)
    )
    matches_df = decontaminator.matches(
        docs, create_df(spark, list(enumerate(items)), "item_id BIGINT, text STRING")
    )
    expected = [(i, i, 1.0, 1.0) for i in range(len(items))]
    assert_same_rows(
        matches_df.select("doc_id", "item_id", "coverage", "consistency"), expected
    )


def test_matches_scripts_without_spaces_and_logs_short_item_count(spark, caplog):
    chinese_template = "小明有{}个苹果，他给了小红{}个，请问他还剩下几个苹果？"
    japanese_item = "日本で一番高い山は何ですか"
    thai_item = "เมืองหลวงของประเทศไทยคืออะไร"
    items = [chinese_template.format(5, 2), japanese_item, thai_item, "of the", None]
    texts = [
        f"练习{chinese_template.format(12, 7)}答案见下页",
        f"Quiz{japanese_item}と聞いた",
        f"ถามว่า{thai_item}",
        "小明喜欢吃苹果",
    ]
    matches_df = Decontaminator().matches(
        documents(spark, enumerate(texts)),
        create_df(spark, list(enumerate(items)), "item_id BIGINT, text STRING"),
    )
    actual_df = matches_df.select("doc_id", "item_id", "coverage", "changed_slots")
    assert_same_rows(actual_df, [(0, 0, 1.0, 2), (1, 1, 1.0, 0), (2, 2, 1.0, 0)])
    assert "2 benchmark items have under 5 tokens" in caplog.text


def test_clean_preserves_uncontaminated_rows_without_python_udfs(docs, benchmark):
    cleaned_df = Decontaminator().clean(docs, benchmark)
    contaminated_ids = [doc_id for doc_id, (_, items) in CASES.items() if items]
    assert_same_rows(
        cleaned_df,
        [tuple(row) for row in docs.collect() if row.doc_id not in contaminated_ids],
    )
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", get_executed_plan(cleaned_df)
    )


def test_handles_empty_documents_or_benchmark(docs, benchmark):
    assert Decontaminator().clean(docs, benchmark.limit(0)).count() == docs.count()
    assert Decontaminator().report(docs.limit(0), benchmark).isEmpty()


def test_reports_every_id_of_duplicated_item(spark):
    duplicates_df = create_df(
        spark,
        [(item_id, ORIGINAL) for item_id in [None, *range(300)]],
        "item_id BIGINT, text STRING",
    )
    matches_df = Decontaminator().matches(
        documents(spark, [(1, ORIGINAL), (2, FILLER)]), duplicates_df
    )
    assert_same_rows(
        matches_df.select("doc_id", "item_id"), duplicates_df.selectExpr("1", "item_id")
    )


def test_filters_windows_before_shuffle_for_large_benchmark(spark, docs, benchmark):
    with session_settings(spark, NO_BROADCAST):
        plan = get_executed_plan(
            Decontaminator(broadcast_tokens=0).matches(docs, benchmark)
        )
    assert re.search(
        r"Exchange hashpartitioning\(window_hash.*\n.*BroadcastHashJoin .*LeftSemi",
        plan,
    )


def test_filters_windows_before_shuffle_for_large_benchmark_with_only_seed_windows(
    spark, docs, benchmark
):
    with session_settings(spark, NO_BROADCAST):
        plan = get_executed_plan(
            Decontaminator(broadcast_tokens=0).matches(
                docs, benchmark.where("item_id = 2")
            )
        )
    assert re.search(
        r"Exchange hashpartitioning\(window_hash.*\n.*BroadcastHashJoin .*LeftSemi",
        plan,
    )


@pytest.mark.parametrize(
    ("cells", "most_others"),
    [(1, 99_000), (256, 2000), (bloom.DEFAULT_FILTER_WORDS, 5)],
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, cells, most_others
):
    df = spark.range(100_000).selectExpr("id", "xxhash64(id) AS hash")
    filtered_df = bloom.apply_bloom_filter(df, df.where("id < 1000"), "hash", cells)
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id < 1000)", "count_if(id >= 1000)"
    ).first()
    assert true_positives == 1000 and false_positives <= most_others
