"""Tests for PII redaction. All names, addresses and numbers are fictitious."""

import hashlib
import math
import random
import re

import pytest

from stallwatch.llm.pii import EntityKind, sanitize
from stallwatch.llm.queries import personal_data_spans, read_table
from tests.helpers import values
from tests.llm.corpus import (
    assert_columns_untouched,
    assert_no_python_udfs,
    documents,
    with_conflicting_columns,
)


def digits(match):
    return [int(character) for character in match if character.isdigit()]


def is_luhn_valid(card_digits):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(card_digits[::-1])
        )
        % 10
        == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 14 <= len(digits(match)) <= 19 and is_luhn_valid(digits(match)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match: 10 <= len(digits(match)) <= 15),
}


def plain_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def sanitized(docs, **options):
    return [
        text for _, text in values(sanitize(docs, **options), "doc_id", "sanitized")
    ]


def test_spans_match_reference_patterns_on_random_text(spark):
    rng = random.Random(1)
    fragments = [
        *"..-- +(1😀é\n@a",
        "4111 1111-1111 1111",
        "+1 (555) 010-9999",
        "10.0.0.255",
        "256",
        "a@b.example",
        "007.",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(3_000)]
    texts += ["a@b.example+c@d.example", "+41111111111114", "0" * 40 + "1.2.3.4"]
    doc_spans = values(sanitize(documents(spark, texts)), "doc_id", "spans")
    entity_spans = [
        [(s.kind, s.start, s.end) for s in spans if s.kind != "term"]
        for _, spans in doc_spans
    ]
    assert entity_spans == list(map(plain_spans, texts))
    assert {span[0] for spans in entity_spans for span in spans} == set(
        REFERENCE_PATTERNS
    )


@pytest.fixture(scope="module")
def letters():
    """Return texts where Quenby and 94107 co-occur with one email address. Only 94107 shares a prefix with other terms."""
    pii_texts = [
        f"note {word} from Quenby in 94107 to q@mail.example"
        for word in ("one", "two", "three", "four", "five")
    ]
    other_texts = [
        f"note one two three four five from town in 941{number:02d}x to all"
        for number in range(60)
    ]
    return [*pii_texts, "Quenby called", *other_texts]


def test_generalizes_or_removes_terms_that_disclose_an_entity(spark, letters):
    texts = sanitized(documents(spark, letters))
    assert texts[0] == "note one from [REMOVED] in 941* to [EMAIL]"
    assert texts[5:] == ["[REMOVED] called", *letters[6:]]


def test_query_masks_disclosing_terms_in_documents_without_entities(
    spark, letters, tmp_path
):
    texts = [*letters, "😀 QUENBY at 999.1.1.1", *["filler"] * 200]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    spans_by_doc = dict(
        values(personal_data_spans(spark, str(tmp_path)), "doc_id", "spans")
    )
    assert spans_by_doc[0] == "term:14:20,term:24:29,email:33:47"
    assert {
        doc_id: spans for doc_id, spans in spans_by_doc.items() if doc_id >= 5 and spans
    } == {5: "term:0:6", 66: "term:2:8"}


def test_disclosure_threshold_and_masking_scope_are_configurable(spark, letters):
    assert (
        sanitized(documents(spark, letters), max_disclosure=1.0)[0]
        == "note one from Quenby in 941* to [EMAIL]"
    )
    assert sanitized(documents(spark, letters), everywhere=False)[5:] == letters[5:]
    entity_kinds = [EntityKind("person", "(?i)quenby")]
    texts = sanitized(
        documents(spark, [*letters, "just 94107"]), kinds=entity_kinds, everywhere=True
    )
    assert (texts[5], texts[-1]) == ("[PERSON] called", "just 941*")


def test_counts_cooccurrence_regardless_of_preceding_entity_mentions(spark):
    email_thread = "a@mail.example " * 16 + "Quenby q@mail.example"
    texts = [
        email_thread,
        "Quenby q@mail.example one",
        "Quenby q@mail.example two",
        *["other"] * 50,
    ]
    expected = [
        "[EMAIL] " * 16 + "[REMOVED] [EMAIL]",
        "[REMOVED] [EMAIL] one",
        "[REMOVED] [EMAIL] two",
    ]
    assert sanitized(documents(spark, texts))[:3] == expected


def test_masked_terms_match_brute_force_pair_counting(spark):
    rng = random.Random(2)
    entities = [f"n{number}@mail.example" for number in range(200)]
    terms = [f"w{number}" for number in range(300)]
    rows = [
        rng.sample(entities, size) + rng.sample(terms, 20)
        for size in [0, 0, 0, 1, 3, 20] * 15 + [150] * 4
    ]
    texts = [" ".join(rng.sample(row, len(row))) for row in rows]
    texts += texts[::7]
    inverted_index = {
        word: {doc_id for doc_id, text in enumerate(texts) if word in text.split()}
        for word in entities + terms
    }

    def discloses(term, entity):
        shared_doc_ids = inverted_index[term] & inverted_index[entity]
        if len({texts[doc_id] for doc_id in shared_doc_ids}) < 3:
            return False
        information_content = math.log(len(texts) / len(inverted_index[entity]))
        return (
            information_content
            + math.log(len(shared_doc_ids) / len(inverted_index[term]))
            >= 0.9 * information_content
        )

    disclosing_terms = [
        term for term in terms if any(discloses(term, entity) for entity in entities)
    ]
    doc_spans = values(sanitize(documents(spark, texts)), "doc_id", "spans")
    masked = [
        (texts[doc_id][s.start : s.end], doc_id)
        for doc_id, spans in doc_spans
        for s in spans
        if s.kind == "term"
    ]
    assert 0 < len(disclosing_terms) < len(terms)
    assert sorted(masked) == sorted(
        (term, doc_id) for term in disclosing_terms for doc_id in inverted_index[term]
    )


def test_duplicate_texts_do_not_increase_cooccurrence_support(spark):
    assert (
        sanitized(documents(spark, ["Quenby q@mail.example"] * 9 + ["other"] * 90))[0]
        == "Quenby [EMAIL]"
    )


def test_handles_edge_case_rows(spark):
    many_emails_text = " ".join(
        f"n{number}@mail.example w{number}" for number in range(5_000)
    )
    long_tokens_text = (
        "7" * 200_000 + " " + "a" * 200_000 + "@ x@" + "y." * 50_000 + "z"
    )
    texts = [
        None,
        "",
        "\ufeff😀 +41111111111114 ok",
        "a 1.2.3.4",
        "a 1.2.3.4",
        many_emails_text,
        long_tokens_text,
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, doc_id=[0, 1, None, 3, 3, 5, 6]), "spans", "sanitized"
    )
    result = sanitize(docs)
    assert_no_python_udfs(result)
    rows = result.collect()
    assert_columns_untouched(rows)
    expected = [
        "",
        "",
        "\ufeff😀 [PHONE] ok",
        "a [IP]",
        "a [IP]",
        re.sub(r"n\d+@\S+", "[EMAIL]", many_emails_text),
    ]
    assert sorted(row.sanitized for row in rows) == sorted(
        [*expected, long_tokens_text[:400_003] + "[EMAIL]"]
    )
    assert [row.spans for row in rows if not row.text] == [[], []]


def test_empty_input_returns_no_rows(spark):
    assert sanitized(documents(spark)) == []


def test_query_returns_spans_counts_and_hash_for_every_document(spark, data_dir):
    texts = dict(values(read_table(spark, data_dir, "documents"), "doc_id", "text"))
    for row in personal_data_spans(spark, data_dir).collect():
        spans = plain_spans(texts.pop(row.doc_id))
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("term")
        ] == serialized_spans
    assert not texts
