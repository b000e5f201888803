"""Small synthetic corpora for tests."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

Row = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "block size tokens score hub n_words kept spans length offset start lang_pred notices shift".split()


def documents(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, with extra columns to expose name collisions."""
    return create_df(spark, rows, "doc_id BIGINT, text STRING").withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
    )


def generate_words(rng: Random, num_words: int, vocab_size: int = 400) -> list[str]:
    """Sample Zipf-distributed words from a vocabulary that includes non-ASCII and very long words."""
    ranks = rng.choices(
        range(vocab_size), [1 / (rank + 1) for rank in range(vocab_size)], k=num_words
    )
    return [
        ("w", "É", "Word", "語", "long-" * 8)[rank % 5 if rank > 3 else 0] + str(rank)
        for rank in ranks
    ]


def apply_random_edits(rng: Random, words: list[str], num_edits: int) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = generate_words(
            rng, rng.randrange(2)
        )
    return words


def generate_edge_case_corpus(seed: int, num_originals: int = 40) -> list[Row]:
    """Generate duplicates, near-duplicate chains, shared passages, one large cluster, and edge-case texts and ids."""
    rng = Random(seed)
    passages = [generate_words(rng, length) for length in (8, 14, 30)]
    word_lists = []
    for _ in range(num_originals):
        words = generate_words(rng, rng.choice([1, 2, 4, 12, 13, 30, 60, 150]))
        position = rng.randrange(len(words) + 1)
        word_lists.append(
            words[:position] + rng.choice([[], *passages]) + words[position:]
        )
        for _ in range(rng.choice([0, 0, 1, 4])):
            word_lists.append(apply_random_edits(rng, word_lists[-1], rng.randrange(3)))
    cluster_base = generate_words(rng, 90)
    word_lists += [
        apply_random_edits(rng, cluster_base, rng.randrange(5))
        for _ in range(num_originals)
    ]
    texts = [
        "".join(word + rng.choice([" "] * 60 + ["\n", "\t ", "\x0b"]) for word in words)
        for words in word_lists
    ]
    long_text = " ".join(generate_words(rng, 6000))
    texts += [
        None,
        None,
        "",
        " \n",
        "a\xa0b",
        "A\xa0B",
        "ha " * 200,
        "ha " * 90,
        "\0" * 70,
        "\0" * 60,
    ]
    texts += [long_text, f"{long_text} end"]
    ids = rng.sample(range(-50, 1000), len(texts) - 1)
    return list(zip([*ids, 2**62], texts, strict=True))
