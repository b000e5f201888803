"""Tests for language identification and toxicity scoring. All insults and sentences are synthetic."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from random import Random

import numpy as np
import pytest

from tests.llm.corpora import documents, generate_words
from tests.support import (
    NO_BROADCAST,
    assert_same_rows,
    get_executed_plan,
    create_df,
    collect_rows,
)
from tillhouse.llm import execution, language, toxicity
from tillhouse.runtime import session_settings

SENTENCES = [
    (
        "en",
        "the weather was fine and the children were playing in the garden with their friends",
    ),
    ("de", "das Wetter war schön und die Kinder spielten mit ihren Freunden im Garten"),
    ("ru", "погода была хорошая и дети играли в саду со своими друзьями"),
    (None, "unlabelled"),
    ("fr", None),
]

# Expected number of default lexicon matches in each text.
EXPECTED_MATCH_COUNTS = {
    "you are an idiot": 1,
    "you 1d10t, you $tup1d l0ser!!!": 3,
    "іdіоt ｍｏｒｏｎ stu\u200bpid I\u0336DIOTS": 4,
    "just shut\nup": 1,
    "you piece of shit": 2,
    "the trash can is next to the circus clowns": 0,
    "trash like you belongs in the trash can": 1,
    "scumble the oxymoron in room 5708": 0,
    "": 0,
    None: 0,
}


def test_profile_is_weighted_sum_of_trigram_vectors():
    encoder = language.Encoder(dimensions=256)
    text = " abab ab ba abab "
    counts = Counter(text[i : i + 3] for i in range(len(text) - 2))
    vectors = encoder.gram_vectors(
        np.array([list(map(ord, trigram)) for trigram in counts], np.uint32)
    )
    expected = np.sqrt(list(counts.values())).round() @ vectors
    assert (
        encoder.profiles(["other", "ABAB, ab - ba 12 abab"], np.arange(2))[1].tolist()
        == expected.tolist()
    )
    assert np.abs(vectors @ vectors.T - 256 * np.eye(len(vectors))).max() < 80


def test_identifies_languages_and_marks_texts_without_letters_undetermined(spark):
    model = language.train(create_df(spark, SENTENCES, "lang STRING, text STRING"))
    texts = [
        "their garden was fine",
        "die Kinder und ihre Freunde " * 60_000,
        "дети в саду",
        "12 + 34",
        "",
        None,
    ]
    docs = documents(
        spark, [*enumerate(texts), (0, texts[0]), (None, "これは別の言語です")]
    )

    predictions_df = model.identify(docs).selectExpr(
        "doc_id", "lang_pred", "score BETWEEN 0.2 AND 1"
    )
    expected = [(0, "en", True)] * 2 + [
        (1, "de", True),
        (2, "ru", True),
        *((i, "und", False) for i in (3, 4, 5)),
    ]
    assert_same_rows(predictions_df.filter("doc_id IS NOT NULL"), expected)
    assert_same_rows(model.recognised(docs), docs.filter("doc_id < 3"))
    assert model.identify(docs.limit(0)).collect() == []


def test_drops_unseen_language_and_noise_but_keeps_short_clean_texts(spark):
    rng = Random(1)
    words = f"{SENTENCES[0][1]} while a little later one old man came along to tell another long story".split()
    examples = [
        ("en", " ".join(rng.choices(words, k=length)))
        for length in (1, 2, 4, 8, 16, 40, 200) * 20
    ]
    model = language.train(create_df(spark, examples, "lang STRING, text STRING"))
    clean_texts = [
        "garden",
        "the old man",
        SENTENCES[0][1],
        " ".join(rng.choices(words, k=2000)),
    ]
    italian = "il tempo era bello e i bambini giocavano in giardino con i loro amici fino alla fine della lunga storia"
    # Synthetic noise: words made of random letters.
    noise = " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=5)) for _ in range(2000)
    )
    docs = documents(spark, enumerate([*clean_texts, italian, noise]))
    assert (
        model.identify(docs)
        .filter(f"score <= {2 / model.encoder.dimensions**0.5}")
        .isEmpty()
    )
    assert_same_rows(model.recognised(docs).select("text"), zip(clean_texts))


def test_predicts_undetermined_without_labels_and_breaks_ties_alphabetically(spark):
    docs = documents(spark, [(1, "same words")])
    for examples, expected in (
        ([], "und"),
        ([("b", "same words"), ("a", "same words")], "a"),
    ):
        model = language.train(create_df(spark, examples, "lang STRING, text STRING"))
        assert collect_rows(model.identify(docs).select("lang_pred")) == [(expected,)]


def test_matches_obfuscated_terms_and_skips_allowlisted_phrases(spark):
    scored_df = toxicity.ToxicityModel().score(
        documents(spark, [(None, text) for text in EXPECTED_MATCH_COUNTS] * 2)
    )
    expected = [
        (text, count, count > 0) for text, count in EXPECTED_MATCH_COUNTS.items()
    ] * 2
    assert_same_rows(
        scored_df.selectExpr("text", "n_matches", "score BETWEEN 0.5 AND 1"), expected
    )


def test_score_decreases_with_text_length_and_trailing_term_still_matches(spark):
    docs = documents(
        spark,
        [
            (num_words, "word " * num_words + "idiot")
            for num_words in (10, 1000, 400_000)
        ],
    )
    short_row, long_row, very_long_row = (
        toxicity.ToxicityModel().score(docs).orderBy("doc_id").collect()
    )
    assert short_row.score > 0.5 > long_row.score > very_long_row.score
    assert very_long_row.n_matches == 1


def test_learns_new_terms_without_overfitting_to_duplicated_text(spark):
    rng = Random(2)

    def generate_text(*injected_terms: str) -> str:
        words = [*generate_words(rng, 40), *injected_terms]
        rng.shuffle(words)
        return " ".join(words)

    toxic_texts = [
        generate_text(f"zorg{rng.choice('abc')}", "zorgu") for _ in range(30)
    ] + [generate_text("zorgu", "harmless")] * 30
    rows = [
        *((text, 1) for text in toxic_texts),
        *((generate_text(), 0) for _ in range(300)),
        (None, 1),
        ("", 0),
        ("zorgu", None),
    ]
    model = toxicity.train(create_df(spark, rows, "text STRING, toxic INT"))

    docs = documents(
        spark,
        enumerate(
            [
                generate_text("zorgu", "z0rgish"),
                generate_text("harmless", "harmless"),
                generate_text("idiot", "moron"),
            ]
        ),
    )
    assert_same_rows(
        model.score(docs).selectExpr("doc_id", "score >= 0.5"),
        [(0, True), (1, False), (2, True)],
    )


@pytest.mark.parametrize(("limit", "broadcast"), [(2, True), (1, False)])
def test_labels_are_broadcast_only_within_the_limit(spark, limit, broadcast):
    labels_df = create_df(
        spark, [(1, 1), (3, 0), (2, None)], "doc_id BIGINT, toxic INT"
    )
    with session_settings(spark, NO_BROADCAST):
        labelled_df = toxicity.join_labels(
            documents(spark, [(1, "a"), (2, "b")]), labels_df, limit
        )
        assert ("BroadcastHashJoin" in get_executed_plan(labelled_df)) == broadcast
    assert collect_rows(labelled_df) == [("a", 1)]


@pytest.mark.parametrize("rows", [[], [("idiot", 1)], [("", 0), ("", 1)]])
def test_learns_no_terms_from_insufficient_labels(spark, rows):
    assert (
        toxicity.train(create_df(spark, rows, "text STRING, toxic INT")).terms
        == toxicity.DEFAULT_TERMS
    )


def test_label_join_avoids_sort_above_broadcast_limit(spark):
    labels_df = create_df(spark, [(1, 1), (3, 0)], "doc_id BIGINT, toxic INT")
    with session_settings(spark, NO_BROADCAST):
        assert "Sort" not in get_executed_plan(
            toxicity.join_labels(documents(spark, [(1, "a"), (2, "b")]), labels_df, 1)
        )


def test_batch_normalization_preserves_text_boundaries():
    texts = ["", " 1d\u200b10t\n\n", "\u200b", "5708 , !!", "a \u200b b0y!"]
    assert toxicity.normalize_texts(texts) == ["", "idiot", "", "5708 !!", "a boy"]
    assert toxicity.normalize_texts([]) == []


def test_prunes_low_support_terms_without_changing_model(spark, monkeypatch):
    rng = Random(3)
    rows = [
        (" ".join([*generate_words(rng, 20), "zorgu", *generate_words(rng, 20)]), 1)
        for _ in range(30)
    ]
    rows += [
        (" ".join([*generate_words(rng, 20), *(f"{i}{j:02}" for j in range(20))]), 0)
        for i in range(300)
    ]
    labelled_df = create_df(spark, rows, "text STRING, toxic INT")
    materialized_dfs = []
    original_materialize = toxicity.materialize

    def materialize_spy(terms_df):
        materialized_dfs.append(original_materialize(terms_df))
        return materialized_dfs[-1]

    monkeypatch.setattr(toxicity, "materialize", materialize_spy)
    model = toxicity.train(labelled_df)
    assert "zorgu" in model.terms
    assert sum(terms_df.count() for terms_df in materialized_dfs) < 400

    original_term_evidence = toxicity._term_evidence
    monkeypatch.setattr(
        toxicity,
        "_term_evidence",
        lambda *args: original_term_evidence(*args[:-1], 0.0),
    )
    monkeypatch.setattr(toxicity, "_BROADCAST_TERMS", 0)
    assert toxicity.train(labelled_df) == model


def get_join_row_counts(plan) -> Iterator[int]:
    """Yield the output row count of each join in a plan executed with adaptive query execution disabled."""
    if "Join" in plan.nodeName():
        yield plan.metrics().apply("numOutputRows").value()
    for child_index in range(plan.children().size()):
        yield from get_join_row_counts(plan.children().apply(child_index))


@pytest.mark.parametrize("clean_texts", [8, 40])
def test_joins_each_word_to_candidates_once_regardless_of_slice_count(
    spark, monkeypatch, clean_texts
):
    monkeypatch.setattr(execution, "SLICE_BYTES", 1)
    examples_df = create_df(
        spark,
        [("you zorgish cat", 1), *[("you zorgish dog", 0)] * clean_texts],
        "text STRING, toxic INT",
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        weights_df = toxicity._term_evidence(
            examples_df, 3.0, 3.0 * clean_texts, 0.0
        ).select("term", "weight")
        shared_term_weights = [
            (term, 1 / (clean_texts + 2))
            for term in ("you", "zorgish", "zorg*", "zorgis*")
        ]
        assert_same_rows(weights_df, [("cat", 0.5), *shared_term_weights])
        assert (
            max(get_join_row_counts(weights_df._jdf.queryExecution().executedPlan()))
            == 5
        )


def test_stem_aggregates_non_toxic_word_counts_in_any_script(spark):
    # Synthetic words near the stem length boundaries, using one- to four-byte UTF-8 characters.
    toxic_text = "zor zorg zorgish é語𠀀𠀁𠀂𠀃x"
    clean_texts = [
        "zor zorg zorgu zorgis zorgish",
        "",
        "zorgu é語𠀀 é語𠀀𠀁 é語𠀀𠀁𠀂𠀃y",
    ]
    examples_df = create_df(
        spark,
        [(toxic_text, 1), *((text, 0) for text in clean_texts)],
        "text STRING, toxic INT",
    )
    word_counts = [
        ("zor", 1, 1),
        ("zorg", 1, 1),
        ("zorgish", 1, 1),
        ("é語𠀀𠀁𠀂𠀃x", 1, 0),
    ]
    stem_counts = [
        ("zorg*", 2, 5),
        ("zorgis*", 1, 2),
        ("é語𠀀𠀁*", 1, 2),
        ("é語𠀀𠀁𠀂𠀃*", 1, 1),
    ]
    expected = [
        (term, num_toxic / (num_toxic + num_clean + 1))
        for term, num_toxic, num_clean in word_counts + stem_counts
    ]
    assert_same_rows(
        toxicity._term_evidence(examples_df, 4.0, 9.0, 0.0).select("term", "weight"),
        expected,
    )
