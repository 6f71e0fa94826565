"""Compare prefix tables with the token counts from encoding every prefix with the tokenizer library."""

import os
import random

import pytest
from tokenizers import Tokenizer

from stallwatch.llm.queries import TOKENIZER_FILE, read_table, token_counts
from stallwatch.llm.token_counts import (
    PrefixTokenCounter,
    count_tokens,
    tokens_in_prefix,
    truncate,
    with_prefix_table,
)
from tests.helpers import values
from tests.llm.corpus import (
    assert_columns_untouched,
    documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def lengths(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda texts: [
        len(tokens)
        for tokens in tokenizer.encode_batch(list(texts), add_special_tokens=False)
    ]


@pytest.fixture(scope="module")
def counter(tokenizer_file):
    return PrefixTokenCounter.from_file(tokenizer_file)


def prefixes(text):
    return [text[:length] for length in range(len(text) + 1)]


def test_prefix_counts_match_tokenizer_on_random_text(counter, lengths):
    rng = random.Random(1)
    fragments = [
        *"    \n\n\t\r\xa0\u2003\x1c\x85''!<|>.-=0179aelrsvé東😀\u0301\x00",
        "'re",
        "'ll",
        "'ve",
        "<|endoftext|>",
    ]
    fragments += [
        "information",
        " unbeliev",
        "ably",
        "--------",
        "aaaaaaa",
        "\U0001e6c0",
    ]
    for _ in range(1_500):
        text = "".join(rng.choices(fragments, k=rng.randrange(14)))
        assert counter.counts(text).tolist() == lengths(prefixes(text)), text


def test_code_point_splitting_matches_tokenizer(counter, lengths):
    blocks = [
        range(start, start + 0x800)
        for start in range(0, 0x34000, 0x800)
        if start != 0xD800
    ]
    texts = ["'s".join(map(chr, block)) for block in blocks]
    assert [counter.counts(text)[-1] for text in texts] == lengths(texts)


def test_prefix_table_supports_truncation_and_counts_without_tokenizer(
    spark, tokenizer_file, lengths
):
    text = "the information\n\nwe've got"
    counts = lengths(prefixes(text))
    assert counts != sorted(counts)
    prefix_df = with_prefix_table(documents(spark, [text, None]), tokenizer_file)
    truncated_cols = (truncate("text", "prefix_tokens", budget) for budget in range(9))
    count_cols = (
        tokens_in_prefix("prefix_tokens", num_chars) for num_chars in (9, 999)
    )
    longest = [
        max((p for p, count in zip(prefixes(text), counts) if count <= budget), key=len)
        for budget in range(9)
    ]
    assert values(prefix_df, "doc_id", *truncated_cols, *count_cols) == [
        (0, *longest, counts[9], counts[-1]),
        (1, *[""] * 9, 0, 0),
    ]


def test_handles_edge_case_rows(spark, tokenizer_file, lengths):
    texts = [
        None,
        "",
        "one two three",
        "one two three",
        "one two three four",
        generate_text(1, 60_000),
        "ab" * 60_000,
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, doc_id=[0, 1, 2, 2, None, 5, 6]), "n_tokens"
    )
    rows = count_tokens(docs, tokenizer_file, limit=3).collect()
    assert_columns_untouched(rows)
    assert [row.n_tokens for row in rows] == lengths(text or "" for text in texts)
    assert [(row.over_limit, row.fit_chars) for row in rows[:5]] == [(False, 0)] * 2 + [
        (False, 13)
    ] * 2 + [(True, 13)]
    assert count_tokens(documents(spark), tokenizer_file, limit=3).collect() == []


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="byte-level BPE"):
        PrefixTokenCounter.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_token_counts_query_covers_every_document(spark, data_dir, lengths):
    ids, texts = zip(
        *values(read_table(spark, data_dir, "documents"), "doc_id", "text")
    )
    expected = [
        (doc_id, len(text.encode()), n, n > 512)
        for doc_id, text, n in zip(ids, texts, lengths(texts))
    ]
    assert values(token_counts(spark, data_dir).drop("fit_chars")) == expected
