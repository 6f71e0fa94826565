"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random

from tests.helpers import make_df, physical_plan

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row key count label order pos size words digest position origin form value _key _salt _record _digest _spans "
    "_word _bits _position _shard _order _slice _offset _blocks _group"
).split()

# Syllables for synthetic languages. Languages in the same family share most of their syllables.
SYLLABLES = {
    "en": "th er ing st an wh ly ed".split(),
    "de": "th er ung st an ch ei ed".split(),
    "fr": "qu la re on ti eau è mi".split(),
    "es": "qu la re on ti ión ñ mi".split(),
    "ru": "ни ст ов ка про ть".split(),
}


def generate_text(seed, num_words, lang="en"):
    """Generate deterministic text with a long-tailed word distribution."""
    rng = random.Random(f"{seed} {lang}")
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.choice([1, 2, 3, 3, 4, 5])))
        for _ in range(num_words)
    )


def documents(spark, texts=(), **columns):
    """Create a DataFrame with one row per text. Pass other columns as lists; ``doc_id`` defaults to 0, 1, 2, etc."""
    columns = {"doc_id": range(len(texts)), "text": texts} | columns
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [dict(zip(columns, row)) for row in zip(*columns.values())],
    )


def with_conflicting_columns(docs, *extra_cols):
    """Add a sentinel string column for each name that could collide with an operator's own columns."""
    return docs.selectExpr(
        "*",
        "'mine' AS `a.b`",
        *(f"'mine' AS `{name}`" for name in (*CONFLICTING_COLUMNS, *extra_cols)),
    )


def assert_columns_untouched(rows):
    assert all(
        row[name] == "mine" for row in rows for name in ("a.b", *CONFLICTING_COLUMNS)
    )


def assert_no_python_udfs(df):
    assert not any(
        keyword in physical_plan(df) for keyword in ("Python", "Pandas", "Arrow")
    )
