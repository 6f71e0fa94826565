"""Redact PII and the quasi-identifiers that disclose it, using only Spark's built-in functions.

Regular expressions detect the protected entities. Masking them is not enough if a surname or street left in the text
identifies the same entity, so the pointwise mutual information of terms and entities is estimated from the corpus
(Sanchez and Batet, "C-sanitized", 2016). With ``n`` as document frequency and ``N`` as the total document count:

    information content of entity c     IC(c)     = log(N / n(c))
    information about c in term t       PMI(c, t) = log(N * n(c, t) / (n(c) * n(t)))

A term *discloses* an entity if ``PMI / IC`` reaches a threshold. It is then generalised to a prefix, for example
``94107`` to ``941*``, or removed if the generalised form also discloses an entity.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallwatch.functions.basics import let
from stallwatch.llm.frames import text_or_empty
from stallwatch.operators.joins import probably_in, salted_join
from stallwatch.operators.layout import unique_column_name, repeat_rows
from stallwatch.scratch import materialize

TERM = "term"
REMOVED = "[REMOVED]"

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_GENERALISED_PREFIX_CHARS = 3

# To limit skew, a text with many entities (such as a directory) is distributed across tasks in blocks of this size.
# Each block is paired with all of the text's terms.
_ENTITIES_PER_BLOCK = 64

# Prune a pair only if its upper bound is below the threshold by more than floating-point rounding error.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class EntityKind:
    """A type of protected entity. Matches are leftmost and non-overlapping, and invalid matches are dropped.

    ``hint`` is a cheap prefilter pattern that occurs in every match. ``entity`` normalises all spellings of an entity
    to the same value.
    """

    name: str
    pattern: str
    hint: str = ""
    is_valid: Callable[[Column], Column] = F.isnotnull
    entity: Callable[[Column], Column] = F.lower


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_ipv4_address(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."), lambda octet: octet.try_cast("double") <= 255
    )


def _is_card_number(match: Column) -> Column:
    def compute_luhn_value(digit: Column, index: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (index % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    values = F.transform(
        F.split(F.reverse(_extract_digits(match)), ""), compute_luhn_value
    )
    checksum = F.aggregate(values, F.lit(0), lambda acc, value: acc + value)
    return F.length(_extract_digits(match)).between(14, 19) & (checksum % 10 == 0)


def _is_phone_number(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(10, 15)


# Possessive quantifiers and lookbehinds do not affect the matches. They keep matching time linear and prevent stack
# overflows on very long runs.
PII_KINDS = (
    EntityKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    EntityKind(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]", _is_ipv4_address
    ),
    EntityKind(
        "card", r"[0-9](?:[\x20-]?[0-9]){13,}+", "", _is_card_number, _extract_digits
    ),
    EntityKind(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]", "", _is_phone_number, _extract_digits
    ),
)


def sanitize(
    docs: DataFrame,
    kinds: Sequence[EntityKind] = PII_KINDS,
    max_disclosure: float = 0.9,
    min_texts: int = 3,
    everywhere: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``spans`` and the ``sanitized`` text to every row, replacing any existing columns with those names.

    A span has ``start`` and ``end`` (zero-based code point offsets, end exclusive), ``kind`` and ``replacement``. Spans
    are sorted by start, then by the order of ``kinds``; disclosing terms have the kind ``term``. Overlapping spans are
    all listed, but are masked together with the first span's replacement.

    A term discloses an entity if ``PMI / IC`` is at least ``max_disclosure`` and the two co-occur in at least
    ``min_texts`` distinct texts. Such terms are masked in all texts or, if ``everywhere`` is false, only in texts that
    mention an entity.

    Null text is treated as empty and has no spans. Duplicate rows each count as a document and get the same result. IDs
    are used only to salt the join and may be null. Co-occurrence is measured over the whole text. Runtime is linear in
    text length, except when pairing a text's recurring entities with its candidate disclosing terms.
    """
    texts = docs.select(text_or_empty(text_col).alias("text"))
    has_match = reduce(
        operator.or_,
        (F.col("text").rlike(k.hint) & F.col("text").rlike(k.pattern) for k in kinds),
    )
    contexts = materialize(
        _build_entity_contexts(texts.filter(has_match), kinds).filter(
            F.size("mentions") > 0
        )
    )
    disclosing_forms = materialize(
        _find_disclosing_forms(contexts, texts, max_disclosure, min_texts)
    )
    if everywhere:
        without_mentions = _build_entity_contexts(
            _prefilter_texts_by_forms(texts, disclosing_forms), kinds
        ).filter(F.size("mentions") == 0)
        contexts = contexts.unionByName(materialize(without_mentions))

    key_col = unique_column_name(docs, "_digest")
    spans_col = unique_column_name(docs, "_spans")
    spans = _spans(contexts, disclosing_forms).toDF(key_col, spans_col)
    joined = salted_join(
        docs.withColumn(key_col, _digest(text_or_empty(text_col))),
        spans,
        [key_col],
        id_col,
    )
    output_spans = F.transform(
        spans_col, lambda span: span.dropFields("order", "covered")
    )
    return joined.withColumns(
        {
            "spans": F.coalesce(output_spans, F.array()),
            "sanitized": _replace_spans(text_or_empty(text_col), F.col(spans_col)),
        }
    ).drop(key_col, spans_col)


def _digest(text: Column) -> Column:
    return F.substring(F.unhex(F.sha2(text, 256)), 1, 16)


def _generalise_term(term: Column) -> Column:
    return F.concat(
        F.left(term, F.least(F.lit(_GENERALISED_PREFIX_CHARS), F.length(term) - 1)),
        F.lit("*"),
    )


def _expand_term_forms(terms: Column) -> Column:
    """Return the deduplicated union of the terms and their generalised forms."""
    return let(
        F.array_distinct(terms),
        lambda unique: F.array_union(unique, F.transform(unique, _generalise_term)),
    )


def _extract_matches(kind_index: int, kind: EntityKind) -> Column:
    """Extract the matches in ``text``, each with its end offset relative to the end of the previous match."""

    def build_match_struct(match: Column, gap: Column) -> Column:
        return F.struct(
            F.lit(kind_index).alias("order"),
            F.when(kind.is_valid(match), kind.entity(match)).alias("value"),
            F.length(match).alias("length"),
            (F.length(gap) + F.length(match)).alias("advance"),
        )

    return F.zip_with(
        F.regexp_extract_all("text", F.lit(kind.pattern), 0),
        F.split("text", kind.pattern),
        build_match_struct,
    )


def _build_entity_contexts(texts: DataFrame, kinds: Sequence[EntityKind]) -> DataFrame:
    """Extract the entity ``mentions``, and the ``terms`` outside them, from each distinct text.

    Duplicates are combined map-side before the only shuffle. All later steps run within the text's partition.
    """
    token_kinds = [*kinds, EntityKind(TERM, _TERM_PATTERN)]
    deduped = texts.groupBy(_digest(F.col("text")).alias("digest")).agg(
        F.first("text").alias("text"), F.count("*").alias("copies")
    )
    matches = F.concat(
        *(
            _extract_matches(kind_index, kind)
            for kind_index, kind in enumerate(token_kinds)
        )
    )
    tokens = deduped.select("digest", "copies", F.posexplode(matches)).select(
        "digest", "copies", "pos", "col.*"
    )

    kind_window = (
        Window.partitionBy("digest", "order")
        .orderBy("pos")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    spans = tokens.withColumn(
        "end", F.sum("advance").over(kind_window).cast("int")
    ).filter(F.col("value").isNotNull())
    spans = spans.withColumn("start", F.col("end") - F.col("length"))

    is_mention = F.col("order") < len(kinds)
    text_window = (
        Window.partitionBy("digest")
        .orderBy("start", "order")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    max_mention_end = F.zeroifnull(
        F.max(F.when(is_mention, F.col("end"))).over(text_window)
    )
    spans = spans.withColumn("outside", F.col("start") >= max_mention_end)
    kind = F.get(F.lit([kind.name for kind in kinds]), "order").alias("kind")
    return spans.groupBy("digest", "copies").agg(
        F.collect_list(
            F.when(is_mention, F.struct("start", "end", "order", kind, "value"))
        ).alias("mentions"),
        F.collect_list(
            F.when(F.col("outside"), F.struct("start", "length", "value"))
        ).alias("terms"),
    )


def _find_recurring_entities(
    contexts: DataFrame, num_docs: int, min_texts: int
) -> DataFrame:
    """Return each text's disclosable ``entities``: those in at least ``min_texts`` texts, but not in every document.

    Entities that occur in exactly the same texts are disclosed by the same terms, so only one representative is kept.
    """
    entities = F.array_distinct(
        F.transform("mentions", lambda mention: F.xxhash64(mention.kind, mention.value))
    )
    mentions = contexts.select("digest", "copies", F.explode(entities).alias("entity"))
    counts = mentions.groupBy("entity").agg(
        F.sum("copies").alias("with_entity"),
        F.count("*").alias("texts"),
        F.bit_xor(F.xxhash64("digest")).alias("seen"),
    )
    counts = counts.filter(
        (F.col("texts") >= min_texts) & (F.col("with_entity") < num_docs)
    )
    counts = (
        counts.groupBy("seen", "with_entity")
        .agg(F.min("entity").alias("entity"))
        .drop("seen")
    )
    recurring = salted_join(mentions, counts, ["entity"], "digest", "inner")
    return recurring.groupBy("digest").agg(
        F.collect_list(F.struct("entity", "with_entity")).alias("entities")
    )


def _find_disclosing_forms(
    contexts: DataFrame, texts: DataFrame, max_disclosure: float, min_texts: int
) -> DataFrame:
    """Return every ``form`` (term or generalisation) that discloses an entity. Counts cover all documents in full.

    Before pairing with entities, forms are pruned by an upper bound on their disclosure. The bound assumes that every
    document where the form co-occurs with any entity (``beside``) contains the least frequent one (``rarest``).
    """
    num_docs = texts.count()

    def compute_margin(joint_count: Column, entity_count: Column) -> Column:
        information = F.log(float(num_docs) / entity_count)
        return (
            information
            + F.log(joint_count / F.col("with_form"))
            - max_disclosure * information
        )

    text_forms = contexts.select(
        "digest", "copies", F.col("terms.value").alias("forms")
    )
    text_forms = text_forms.join(
        _find_recurring_entities(contexts, num_docs, min_texts), "digest"
    )
    text_forms = materialize(
        text_forms.withColumn("forms", _expand_term_forms(F.col("forms")))
    )
    occurrences = text_forms.withColumn("rarest", F.array_min("entities.with_entity"))
    occurrences = occurrences.select(
        "digest", "copies", "rarest", F.explode("forms").alias("form")
    )
    recurring = occurrences.groupBy("form").agg(
        F.sum("copies").alias("beside"),
        F.min("rarest").alias("rarest"),
        F.count("*").alias("texts"),
    )
    recurring = materialize(recurring.filter(F.col("texts") >= min_texts))

    terms = F.transform(
        F.regexp_extract_all("text", F.lit(_TERM_PATTERN), 0),
        lambda term: F.lower(term),
    )
    forms = probably_in(
        texts.select(F.explode(_expand_term_forms(terms)).alias("form")),
        "form",
        recurring.select("form"),
    )
    candidates = recurring.join(
        forms.groupBy("form").agg(F.count("*").alias("with_form")), "form"
    )
    candidates = materialize(
        candidates.filter(
            compute_margin(F.col("beside"), F.col("rarest")) >= -_ROUNDING_TOLERANCE
        ).drop("rarest", "texts")
    )

    text_candidates = salted_join(
        probably_in(occurrences, "form", candidates.select("form")),
        candidates,
        ["form"],
        "digest",
        "inner",
    )
    text_candidates = text_candidates.groupBy("digest").agg(
        F.collect_list(F.struct("form", "beside", "with_form")).alias("forms")
    )
    text_candidates = materialize(
        text_forms.drop("forms")
        .join(text_candidates, "digest")
        .withColumn("times", F.size("entities"))
    )
    pairs = repeat_rows(
        text_candidates, "times", "place", _ENTITIES_PER_BLOCK
    ).withColumn("met", F.get("entities", "place"))
    pairs = pairs.select("copies", "met.*", F.inline("forms"))
    pairs = pairs.filter(
        compute_margin(F.least("beside", "with_entity"), F.col("with_entity"))
        >= -_ROUNDING_TOLERANCE
    )
    pair_counts = pairs.groupBy("entity", "form", "with_entity", "with_form").agg(
        F.sum("copies").alias("with_both"), F.count("*").alias("texts")
    )
    is_disclosing = (F.col("texts") >= min_texts) & (
        compute_margin(F.col("with_both"), F.col("with_entity")) >= 0
    )
    return pair_counts.filter(is_disclosing).select("form").distinct()


def _prefilter_texts_by_forms(texts: DataFrame, forms: DataFrame) -> DataFrame:
    """Filter to texts containing a term in ``forms``, without shuffling the texts. May return a few false positives."""
    hashed = texts.withColumn("digest", _digest(F.col("text")))
    terms = hashed.select(
        "digest",
        F.explode(F.regexp_extract_all("text", F.lit(_TERM_PATTERN), 0)).alias("term"),
    )
    matching_digests = probably_in(terms, F.lower("term"), forms).select("digest")
    return probably_in(texts, _digest(F.col("text")), matching_digests)


def _spans(contexts: DataFrame, disclosing_forms: DataFrame) -> DataFrame:
    """Return the sorted spans of each text that has any. ``covered`` is the maximum end offset of preceding spans."""
    generalised = disclosing_forms.select(
        F.col("form").alias("value"), _generalise_term(F.col("form")).alias("form")
    )
    generalised = salted_join(
        generalised,
        disclosing_forms.withColumn("removed", F.lit(REMOVED)),
        ["form"],
        "value",
    )
    replacements = generalised.select(
        "value", F.coalesce("removed", "form").alias("replacement")
    )

    terms = probably_in(
        contexts.select("digest", F.inline("terms")), "value", disclosing_forms
    )
    terms = salted_join(terms, replacements, ["value"], "digest", "inner")
    terms = terms.withColumns(
        {"end": F.col("start") + F.col("length"), "kind": F.lit(TERM)}
    )
    mentions = contexts.select("digest", F.inline("mentions"))
    mentions = mentions.withColumn(
        "replacement", F.concat(F.lit("["), F.upper("kind"), F.lit("]"))
    )

    preceding_window = (
        Window.partitionBy("digest")
        .orderBy("start", "order")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = mentions.unionByName(terms, allowMissingColumns=True)
    spans = spans.withColumn(
        "covered", F.zeroifnull(F.max("end").over(preceding_window))
    )
    span = F.struct("start", "order", "end", "kind", "replacement", "covered")
    return spans.groupBy("digest").agg(F.sort_array(F.collect_list(span)))


def _replace_spans(text: Column, spans: Column) -> Column:
    """Apply the span replacements to the text. Slicing uses fixed-width UTF-32 to avoid scanning for each offset."""

    def rebuild_text(utf32: Column) -> Column:
        def decode_slice(start: Column, num_bytes: Column) -> Column:
            # The decoder strips one leading byte-order mark, so prepend one to preserve any in the text.
            return F.decode(
                F.concat(
                    F.unhex(F.lit("0000FEFF")),
                    F.substring(utf32, 4 * start + 1, num_bytes),
                ),
                "UTF-32",
            )

        def build_segment(span: Column) -> Column:
            preceding_text = decode_slice(span.covered, 4 * (span.start - span.covered))
            return F.when(
                span.start >= span.covered, F.concat(preceding_text, span.replacement)
            )

        return F.concat(
            F.array_join(F.transform(spans, build_segment), ""),
            decode_slice(F.array_max(spans["end"]), F.length(utf32)),
        )

    return F.when(spans.isNull(), text).otherwise(
        let(F.encode(text, "UTF-32"), rebuild_text)
    )
