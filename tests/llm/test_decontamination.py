"""Tests that check the latent space against a dense SVD, and leak detection against injected leaks and brute force."""

import math
import random
import re
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from stallwatch.llm.decontamination import (
    LeakCriteria,
    BenchmarkLeaks,
    _BenchmarkMatcher,
    lcs_length,
)
from stallwatch.llm.latent_space import (
    LatentSpace,
    Passages,
    Vocabulary,
    fit_latent_space,
)
from stallwatch.llm.queries import benchmark_leaks, read_table
from tests.helpers import column, make_df, values
from tests.llm.corpus import (
    assert_columns_untouched,
    documents,
    generate_text,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string, answer string"


def benchmark(spark, *items):
    return make_df(
        spark,
        ITEMS_SCHEMA,
        [dict(zip(("item_id", "text", "answer"), item)) for item in items],
    )


def embed_passage(seed, passage):
    return f"{generate_text(f'before {seed}', 40 + seed % 17)} {passage} {generate_text(f'after {seed}', 50)}"


def replace_every_nth_word(text, n):
    return " ".join(
        f"other{i}" if i % n == 1 else word for i, word in enumerate(text.split())
    )


def replace_random_words(seed, text, keep_fraction, closing):
    """Replace all but ``keep_fraction`` of the words. The last three are kept if ``closing`` and replaced otherwise."""
    words = text.split()
    keep_indices = set(range(len(words) - 3, len(words)) if closing else ())
    keep_indices |= set(
        random.Random(seed).sample(
            range(len(words) - 3),
            math.ceil(keep_fraction * len(words)) - len(keep_indices),
        )
    )
    return " ".join(
        word if i in keep_indices else f"other{i}" for i, word in enumerate(words)
    )


def test_bit_parallel_lcs_matches_dynamic_programming():
    rng = random.Random(1)
    for _ in range(200):
        first, second = (rng.choices(range(5), k=rng.randrange(90)) for _ in range(2))
        row = [0] * (len(second) + 1)
        for term in first:
            prev_row, row = row, [0]
            for i, other_term in enumerate(second):
                row.append(
                    prev_row[i] + 1
                    if term == other_term
                    else max(prev_row[i + 1], row[-1])
                )
        assert lcs_length(first, second) == row[-1]


def test_randomized_svd_approximates_dense_svd(spark):
    rng = random.Random(2)
    texts = [
        " ".join(f"t{row % 4}w{rng.randrange(8)}" for _ in range(rng.randint(1, 90)))
        for row in range(400)
    ]
    vocabulary = Vocabulary(pa.array(texts))
    encoded = vocabulary.encode(pa.array(texts))
    terms = [np.frombuffer(text.as_py(), vocabulary.dtype) for text in encoded]
    windows = [
        text[start : start + 32]
        for text in terms
        for start in range(0, max(len(text) - 16, 1), 16)
    ]
    counts = np.array(
        [
            np.bincount([*{*w[:16]}, *{*w[16:]}], minlength=vocabulary.size)[-32:]
            for w in windows
        ]
    )
    idf = np.log((len(counts) + 1) / ((counts > 0).sum(axis=0) + 1)) + 1
    _, singular_values, axes = np.linalg.svd(
        counts * idf / np.linalg.norm(counts * idf, axis=1)[:, None], False
    )

    corpus = make_df(
        spark, "terms binary", [{"terms": text.as_py()} for text in encoded]
    ).repartition(3)
    space = fit_latent_space(
        corpus, Passages(encoded[:0], vocabulary.dtype), vocabulary, rank=4
    )
    assert space.idf[-32:] == pytest.approx(idf)
    assert space.singular_values == pytest.approx(singular_values[:4], rel=0.03)
    assert np.linalg.svd(axes[:4] @ space.axes[-32:], compute_uv=False).min() > 0.97


def test_detects_copies_paraphrases_and_excerpts_without_false_positives(spark):
    question = generate_text("question", 40)
    essay = generate_text("essay", 400)
    scrambled = " ".join(random.Random(3).sample(question.split(), 40))
    first_half = " ".join(question.split()[:20])
    passages = [
        question.upper().replace(" ", ",\n"),
        replace_every_nth_word(question, 5),
        f"{first_half} so it is Blue Whale",
        first_half,
    ]
    passages += [" ".join(essay.split()[200:260]), scrambled, "blue whale"]
    passages += ["just four rare words", "just four of the rare words"]
    docs = documents(
        spark,
        [
            embed_passage(seed, passage)
            for seed, passage in enumerate(passages + [""] * 100)
        ],
    )
    items = benchmark(
        spark, (1, question, "blue whale"), (2, essay), (3, "Just four rare words.")
    )
    assert values(
        BenchmarkLeaks(docs, items, answer_col="answer").matches(),
        "doc_id",
        "item_id",
        "kind",
    ) == [
        (0, 1, "copy"),
        (1, 1, "copy"),
        (2, 1, "paraphrase"),
        (4, 2, "excerpt"),
        (7, 3, "copy"),
    ]


def test_multi_block_benchmark_detects_all_verbatim_and_most_reworded_items(spark):
    items = [(key, generate_text(f"item {key}", 15 + key % 50)) for key in range(600)]
    texts = [embed_passage(key, text) for key, text in items] + [
        embed_passage(key + 600, replace_every_nth_word(text, 6)) for key, text in items
    ]
    docs = documents(spark, texts + [generate_text(seed, 200) for seed in range(300)])
    matches = set(
        values(
            BenchmarkLeaks(
                docs, benchmark(spark, *items), block_bytes=120_000
            ).matches(),
            "doc_id",
            "item_id",
        )
    )
    verbatim = {(key, key) for key in range(600)}
    reworded = {(key + 600, key) for key in range(600)}
    assert verbatim <= matches <= verbatim | reworded
    assert len(matches & reworded) >= 0.95 * len(reworded)


def test_large_benchmark_detects_all_borderline_leaks(spark):
    items = [(key, generate_text(f"item {key}", 20 + key % 45)) for key in range(3_000)]
    texts = [
        embed_passage(key, replace_random_words(key, text, 0.4, closing=True))
        for key, text in items[:200]
    ]
    texts += [
        embed_passage(key, replace_random_words(key, text, 0.7, closing=False))
        for key, text in items[200:400]
    ]
    matches = values(
        BenchmarkLeaks(documents(spark, texts), benchmark(spark, *items)).matches(),
        "doc_id",
        "item_id",
    )
    assert matches == [(key, key) for key in range(400)]


def test_detects_all_leak_kinds_when_no_passage_meets_cosine_threshold(spark):
    question = generate_text("question", 40)
    essay = generate_text("essay", 400)
    first_half = " ".join(question.split()[:20])
    passages = [
        replace_every_nth_word(question, 5),
        f"{first_half} so it is B",
        first_half,
        " ".join(essay.split()[192:216]),
        "two words",
    ]
    docs = documents(
        spark, [embed_passage(seed, passage) for seed, passage in enumerate(passages)]
    )
    items = benchmark(spark, (1, question, "b"), (2, essay), (3, "Two words."))
    matches = values(
        BenchmarkLeaks(docs, items, LeakCriteria(min_cosine=9), "answer").matches(),
        "doc_id",
        "item_id",
        "kind",
    )
    assert matches == [
        (0, 1, "copy"),
        (1, 1, "paraphrase"),
        (3, 2, "excerpt"),
        (4, 3, "copy"),
    ]


def test_skips_verification_of_similar_passages_without_word_overlap():
    item = " ".join(f"word{i}" for i in range(30))
    vocabulary = Vocabulary(pa.array([item]))
    texts = [generate_text(seed, 200) for seed in range(100)] + [item]
    items, answers, docs = (
        Passages(vocabulary.encode(pa.array(t)), vocabulary.dtype)
        for t in ([item], [""], texts)
    )
    # In a one-dimensional latent space, every passage has maximum similarity to the item.
    idf = (np.arange(vocabulary.size) > 0).astype(np.float32)
    matcher = _BenchmarkMatcher(
        items,
        answers,
        LatentSpace(idf, np.ones(1), idf[:, None], idf[:, None]),
        LeakCriteria(),
    )
    with mock.patch.object(matcher, "_verdict", wraps=matcher._verdict) as verdict_spy:
        assert matcher.findings(docs) == {(100, 0): (1.0, 1.0, "copy", True)}
    assert verdict_spy.call_count == 1


def test_handles_edge_case_rows(spark):
    item = generate_text("item", 30)
    texts = [None, "", f"{generate_text(1, 80_000)} {item}", item, item, "clean"]
    ids = [0, 1, None, 3, 3, 3]
    docs = with_conflicting_columns(
        documents(spark, texts, doc_id=ids), "item_id", "terms"
    )
    leaks = BenchmarkLeaks(
        docs, benchmark(spark, (9, item), (9, item), (8, item), (7, None), (None, ""))
    )
    clean = (False, 0, None)
    contaminated = (True, 2, 8)
    expected = [
        (None, *contaminated),
        (0, *clean),
        (1, *clean),
        (3, *clean),
        (3, *contaminated),
        (3, *contaminated),
    ]
    assert (
        values(leaks.report(), "doc_id", "contaminated", "n_items", "item_id")
        == expected
    )
    clean_rows = leaks.clean_documents().collect()
    assert_columns_untouched(clean_rows)
    assert sorted(row.doc_id for row in clean_rows) == [0, 1, 3]


def test_handles_empty_tables(spark):
    assert (
        BenchmarkLeaks(documents(spark), benchmark(spark, (1, "some item")))
        .report()
        .collect()
        == []
    )
    assert column(
        BenchmarkLeaks(documents(spark, ["some text"]), benchmark(spark)).report(),
        "contaminated",
    ) == [False]


def test_query_flags_exactly_the_documents_containing_a_benchmark_item(spark, data_dir):
    def normalize(text):
        return " ".join(["", *re.findall(r"[^\W_]+", text.lower()), ""])

    items = [
        normalize(text)
        for text in column(read_table(spark, data_dir, "benchmark"), "text")
    ]
    docs = [
        (doc_id, normalize(text))
        for doc_id, text in values(
            read_table(spark, data_dir, "documents"), "doc_id", "text"
        )
    ]
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in docs]
    assert any(contaminated for _, contaminated in expected)
    assert (
        values(benchmark_leaks(spark, data_dir), "doc_id", "contaminated") == expected
    )
