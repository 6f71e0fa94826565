"""Compare SimHash fingerprints and connected components with bit-by-bit and all-pairs reference implementations."""

import random
import re
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from stallwatch.llm.gray_index import gray_rank, find_spanning_edges
from stallwatch.llm.queries import near_duplicate_groups, read_table
from stallwatch.llm.shingles import SpaceDelimitedWords
from stallwatch.llm.simhash import drop_near_duplicates, find_near_duplicates, simhash
from tests.helpers import make_df, values
from tests.llm.corpus import (
    assert_columns_untouched,
    documents,
    generate_text,
    with_conflicting_columns,
)


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, 1))
        if words
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & np.uint64(1)).sum() > len(hashes)
    )


def find_close_pairs(codes, max_distance):
    codes = np.array(codes, np.uint64)
    return np.argwhere(
        np.triu(np.bitwise_count(codes[:, None] ^ codes) <= max_distance, 1)
    ).tolist()


def connected_components(num_nodes, edges):
    parents = list(range(num_nodes))

    def find_root(node):
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return [find_root(node) for node in range(num_nodes)]


def test_shingle_hashes_match_xxh64_and_only_long_shingles_are_hashed_individually():
    rng = random.Random(4)
    alphabet = [*range(9), *range(97, 256)]
    words = [
        bytes(rng.choices(alphabet, k=length))
        for length in range(1, 300)
        for _ in range(3)
    ]
    with mock.patch.object(
        xxhash, "xxh64_intdigest", wraps=xxhash.xxh64_intdigest
    ) as xxh64_spy:
        hashes, counts = SpaceDelimitedWords(
            pa.array([b" \n", b"\t ".join(words), b""])
        ).shingle_hashes(1, 42)
    assert hashes.tolist() == [xxhash.xxh64_intdigest(word, 42) for word in words]
    assert counts.tolist() == [0, len(words), 0]
    assert xxh64_spy.call_count == sum(len(word) >= 32 for word in words)


@pytest.mark.parametrize(
    "texts",
    [
        [None, "", " "],
        ["go " * num_words for num_words in (256, 257, 258, 259, 512, 513)],
    ],
)
def test_bit_counts_handle_empty_text_and_byte_overflow(spark, texts):
    actual = values(documents(spark, texts), "doc_id", simhash("text"))
    assert [code % 2**64 for _, code in actual] == list(map(plain_fingerprint, texts))


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        None,
        "",
        " \t",
        "One",
        "a  B",
        "a b\x0bc",
        "a b c d",
        "Ä ä\xa0x y\x1cz w",
        "go " * 9,
        generate_text(1, 70_000),
    ]
    actual = values(documents(spark, texts), "doc_id", simhash("text"))
    assert [code % 2**64 for _, code in actual] == list(map(plain_fingerprint, texts))


def test_gray_rank_inverts_the_gray_code(spark):
    ranks = [0, 1, 2, 3, 1000, 2**62 + 5, -1, -(2**63)]
    ranks_df = make_df(spark, "rank bigint", [{"rank": rank} for rank in ranks])
    encoded_df = ranks_df.selectExpr(
        "rank", "rank ^ shiftrightunsigned(rank, 1) AS code"
    )
    assert all(
        rank == actual
        for rank, actual in values(encoded_df, "rank", gray_rank(encoded_df.code))
    )


@pytest.mark.parametrize(
    ("max_distance", "page_size"), [(3, 2**15), (3, 100), (6, 700), (0, 700)]
)
def test_index_components_match_brute_force(spark, max_distance, page_size):
    rng = random.Random(max_distance)

    def flip_bits(code, num_bits, positions=range(64)):
        return code ^ sum(1 << bit for bit in rng.sample(positions, num_bits))

    codes = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(300))]
    for _ in range(900):
        codes.append(
            flip_bits(
                rng.choice(codes),
                rng.choice([max_distance, max_distance, max_distance + 1]),
            )
        )
    # A third of the codes form a dense cluster that shares its leading blocks and fills many pages.
    codes = sorted(
        {
            *codes,
            *(flip_bits(codes[5], rng.randint(1, 7), range(24)) for _ in range(600)),
        }
    )
    signed_codes_df = make_df(
        spark, "code bigint", [{"code": code - (code >> 63 << 64)} for code in codes]
    )
    index_by_code = {code: index for index, code in enumerate(codes)}
    edge_rows = find_spanning_edges(signed_codes_df, max_distance, page_size).collect()
    edges = [(index_by_code[a % 2**64], index_by_code[b % 2**64]) for a, b in edge_rows]
    assert connected_components(len(codes), edges) == connected_components(
        len(codes), find_close_pairs(codes, max_distance)
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(2, 20_000)
    texts = [
        None,
        "",
        long_text,
        long_text + " more",
        long_text.upper(),
        "alone here",
        "alone here",
        "nameless",
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, doc_id=[7, 6, None, 5, -4, 3, 3, None]), "fingerprint"
    )
    expected = [
        (None, None),
        (None, -4),
        (-4, -4),
        (3, 3),
        (3, 3),
        (5, -4),
        (6, 6),
        (7, 6),
    ]
    assert values(find_near_duplicates(docs), "doc_id", "component_id") == expected
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    rows = deduplicated_df.collect()
    assert_columns_untouched(rows)
    assert sorted(row.text for row in rows) == sorted(
        ["", long_text.upper(), "alone here", "nameless"]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark)).collect() == []


def test_near_duplicate_groups_query_matches_brute_force(spark, data_dir):
    ids, texts = zip(
        *values(read_table(spark, data_dir, "documents"), "doc_id", "text")
    )
    codes = list(map(plain_fingerprint, texts))
    roots = connected_components(len(ids), find_close_pairs(codes, 3))
    assert len(set(roots)) < len(ids)
    expected = [
        (doc_id, f"{code:016x}", ids[root])
        for doc_id, code, root in zip(ids, codes, roots)
    ]
    assert values(near_duplicate_groups(spark, data_dir)) == expected
