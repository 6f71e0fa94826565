"""Exact token counts for every prefix of a text, for byte-level BPE tokenizers.

A token sequence is the encoding of its bytes if and only if every two neighbours would stay as they are when encoded
by themselves (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). So each prefix has exactly one last
token that fits the last token of what remains, and ``count[end] = count[end - len(token)] + 1``. One pass fills that
table. Questions about budgets and truncation are then lookups, which cutting an encoding cannot answer: a shorter
text may need other tokens, and even more of them.
"""

from __future__ import annotations

import json
import re
from array import array
from collections import defaultdict
from collections.abc import Callable, Hashable, Sequence
from itertools import accumulate, groupby
from operator import sub
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from stallwatch.functions.basics import ColumnOrName
from stallwatch.llm.frames import broadcast_model, text_or_empty, with_struct_fields

# Splits text into pieces (pre-tokens), given the letter, number and whitespace classes. No token spans two pieces.
_PRETOKENIZER_PATTERN = (
    r" ?[{L}]+|'s|'t|'re|'ve|'m|'ll|'d| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_LONG_CONTRACTIONS = ("'re", "'ve", "'ll")
_NON_BMP_CHAR = re.compile("[\U00010000-\U0010ffff]")

# Vocabulary files store these bytes as is and map all other bytes to code points starting at 256.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Per-worker cache capacities for pieces and for the larger partial results: about 200 MB in total.
_PIECES_KEPT, _PARTS_KEPT = 1_000_000, 200_000
_SHARED_BYTES = 7
_NO_TOKEN = -1


class _BoundedCache(dict):
    """A memoization cache that is cleared when full. Longer keys use more of its capacity."""

    def __init__(self, compute: Callable, capacity: int = _PARTS_KEPT) -> None:
        self.compute = compute
        self.capacity = capacity
        self.load = 0

    def __missing__(self, key: Hashable) -> object:
        if self.load > self.capacity:
            self.clear()
            self.load = 0
        self.load += 1 + len(key) // 32
        value = self[key] = self.compute(key)
        return value


def _alike(character: str) -> str:
    """Map a character to an ASCII letter, digit, symbol or tab of the same class, per ``tokenizers``' Unicode data."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    return next(
        (
            candidate
            for candidate in "x1!"
            if len(pre_tokenize(candidate + character)) == 1
        ),
        "\t",
    )


def _character_classes() -> dict[str, str]:
    """Build regex character classes for the letters ``L``, numbers ``N`` and whitespace ``S`` in the Unicode BMP."""
    ranges = defaultdict(str)
    for char_class, run in groupby(
        map(chr, [*range(0xD800), *range(0xE000, 0x10000)]), _alike
    ):
        chars = list(run)
        ranges[char_class] += f"{chars[0]}-{chars[-1]}"
    return {"L": ranges["x"], "N": ranges["1"], "S": ranges["\t"]}


class PrefixTokenCounter:
    """Counts prefix tokens for one vocabulary by dynamic programming. Token ids are the bytes, then merges by rank."""

    def __init__(
        self, merges: Sequence[tuple[bytes, bytes]], special_tokens: Sequence[str] = ()
    ) -> None:
        vocab = {bytes([byte]): byte for byte in range(256)}
        self._halves, self._merged = {}, {}
        for token, (left, right) in enumerate(merges, 256):
            pair = vocab.get(left), vocab.get(right)
            if None not in pair and self._stay_apart(pair, token):
                vocab[left + right], self._halves[token], self._merged[pair] = (
                    token,
                    pair,
                    token,
                )
        prefixes = {
            token_bytes[:end]: _NO_TOKEN
            for token_bytes in vocab
            for end in range(1, len(token_bytes))
        }
        self._beginnings = prefixes | vocab
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        classes = _character_classes()
        self._piece = re.compile(_PRETOKENIZER_PATTERN.format(**classes))
        self._space_run = re.compile("[{S}][{S}]+".format(**classes))
        self._alike = self._fits = self._openings = self._steps = None

    @classmethod
    def from_file(cls, path: str) -> PrefixTokenCounter:
        """Read a ``tokenizers`` JSON file. It must describe plain byte-level BPE without a normaliser."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        unsupported = [
            config["normalizer"],
            pre_tokenizer.get("add_prefix_space"),
            not pre_tokenizer.get("use_regex", True),
        ]
        unsupported += map(
            model.get,
            (
                "dropout",
                "ignore_merges",
                "continuing_subword_prefix",
                "end_of_word_suffix",
            ),
        )
        unsupported += (
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
        if (
            model["type"] != "BPE"
            or pre_tokenizer.get("type") != "ByteLevel"
            or any(unsupported)
        ):
            raise ValueError(f"Not a plain byte-level BPE tokenizer: {path}")
        byte_decoder = dict(
            enumerate(sorted(set(range(256)) - set(_VISIBLE_BYTES)), 256)
        )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            tuple(part.translate(byte_decoder).encode("latin-1") for part in pair)
            for pair in pairs
        ]
        return cls(merges, [token["content"] for token in added_tokens])

    def counts(self, text: str) -> np.ndarray:
        """Return the token count of ``text[:n]``, encoded on its own, for every ``n`` from 0 to ``len(text)``."""
        if self._steps is None:
            self._alike, self._fits, self._openings = map(
                _BoundedCache, (_alike, self._stay_apart, self._solve)
            )
            self._steps = _BoundedCache(self._piece_steps, _PIECES_KEPT)
        counts = np.zeros(len(text) + 1, np.int32)
        start = 0
        for match in self._special.finditer(text):
            last_piece = self._fill(
                counts[start : match.start() + 1], text[start : match.start()]
            )
            # An incomplete special token is ordinary text and may merge with the preceding piece.
            base_count = counts[match.start()] - self._total(last_piece)
            for length in range(1, len(match[0])):
                counts[match.start() + length] = base_count + self._total(
                    last_piece + match[0][:length]
                )
            start = match.end()
            counts[start] = counts[match.start()] + 1
        self._fill(counts[start:], text[start:])
        return counts

    def _fill(self, counts: np.ndarray, text: str) -> str:
        """Fill ``counts`` in place from ``counts[0]`` for text without special tokens, and return the last piece."""
        pieces = self._pieces(text)
        deltas = np.frombuffer(b"".join(map(self._steps.__getitem__, pieces)), np.int16)
        counts[1:] = counts[0] + np.cumsum(deltas, dtype=np.int32)
        # A whitespace run is split before its last character when text follows, but is one piece at a prefix's end.
        for run in self._space_run.finditer(text):
            counts[run.end()] = counts[run.start()] + self._total(run[0])
        return pieces[-1] if pieces else ""

    def _pieces(self, text: str) -> list[str]:
        if text.isascii() or not _NON_BMP_CHAR.search(text):
            return self._piece.findall(text)
        bmp_text = _NON_BMP_CHAR.sub(lambda character: self._alike[character[0]], text)
        return [
            text[match.start() : match.end()]
            for match in self._piece.finditer(bmp_text)
        ]

    def _total(self, text: str) -> int:
        return sum(sum(array("h", self._steps[piece])) for piece in self._pieces(text))

    def _piece_steps(self, piece: str) -> bytes:
        """Return the token count delta for each character of a piece, packed as 16-bit integers."""
        data = piece.encode()
        counts = self._solve(data)[0]
        if len(data) > len(piece):
            counts = [
                counts[end]
                for end in accumulate(map(len, map(str.encode, piece)), initial=0)
            ]
        elif piece in _LONG_CONTRACTIONS:
            # Without its last letter, the contraction splits into two single-byte pieces: an apostrophe and a letter.
            counts = 0, 1, 2, counts[3]
        return array("h", map(sub, counts[1:], counts)).tobytes()

    def _solve(self, data: bytes) -> tuple[tuple[int, ...], tuple[int, ...], int]:
        """Return the token count and last token of each prefix of a piece, and the earliest start of the next token.

        Results for the leading bytes are cached and reused by pieces with a common prefix.
        """
        if not data:
            return (0,), (_NO_TOKEN,), 0
        lookup_token = self._beginnings.get
        is_compatible = self._fits
        counts, last_tokens, min_start = self._openings[
            data[: min(len(data) - 1, _SHARED_BYTES)]
        ]
        counts = list(counts)
        last_tokens = list(last_tokens)
        for end in range(len(counts), len(data) + 1):
            while (token := lookup_token(data[min_start:end])) is None:
                min_start += 1
            start = min_start
            while (
                token == _NO_TOKEN
                or start
                and not is_compatible[last_tokens[start], token]
            ):
                start += 1
                token = lookup_token(data[start:end], _NO_TOKEN)
            last_tokens.append(token)
            counts.append(counts[start] + 1)
        return tuple(counts), tuple(last_tokens), min_start

    def _stay_apart(self, pair: tuple[int, int], limit: float = float("inf")) -> bool:
        """Return whether no merge with an id below ``limit`` crosses the boundary between two tokens.

        The check undoes the tokens' merges in reverse order.
        """
        left, right = pair
        while self._merged.get((left, right), limit) >= limit:
            if left < 256 and right < 256:
                return True
            if left > right:
                limit, left = left, self._halves[left][1]
            else:
                limit, right = right + 1, self._halves[right][0]
        return False


def count_tokens(
    docs: DataFrame, tokenizer_file: str, limit: int, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, ``over_limit`` and ``fit_chars`` columns, replacing any existing columns with those names.

    ``fit_chars`` is the length of the longest prefix that encodes to at most ``limit`` tokens. All three come from the
    text's prefix table, which stays local to the task. A special token in the text counts as one, and none are added.

    Null text is treated as empty and has 0 tokens. Texts are never truncated. Rows are processed independently, so
    duplicate rows get the same result and empty input produces empty output. Only the vocabulary is broadcast, and
    there is no shuffle.
    """
    if limit < 0:
        raise ValueError("The limit must not be negative.")
    counter_bc = broadcast_model(docs, PrefixTokenCounter.from_file(tokenizer_file))

    @F.arrow_udf("n_tokens bigint, over_limit boolean, fit_chars bigint")
    def compute_token_stats(texts: pa.Array) -> pa.Array:
        n_tokens, fit_chars = np.zeros((2, len(texts)), np.int64)
        for row, text in enumerate(texts):
            counts = counter_bc.value.counts(text.as_py())
            n_tokens[row], fit_chars[row] = (
                counts[-1],
                np.flatnonzero(counts <= limit)[-1],
            )
        return pa.StructArray.from_arrays(
            [n_tokens, n_tokens > limit, fit_chars],
            ["n_tokens", "over_limit", "fit_chars"],
        )

    return with_struct_fields(
        docs, compute_token_stats.asNondeterministic()(text_or_empty(text_col))
    )


def with_prefix_table(
    docs: DataFrame, tokenizer_file: str, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``prefix_tokens``, whose element ``n`` is the token count of the first ``n`` code points.

    Store this column to query it later with :func:`tokens_in_prefix` and :func:`truncate`, which need no tokenizer.
    Null or empty text produces the table ``[0]``.
    """
    counter_bc = broadcast_model(docs, PrefixTokenCounter.from_file(tokenizer_file))

    @F.arrow_udf("array<int>")
    def build_prefix_tables(texts: pa.Array) -> pa.Array:
        return pa.array(
            [counter_bc.value.counts(text.as_py()) for text in texts],
            pa.list_(pa.int32()),
        )

    return docs.withColumn(
        "prefix_tokens", build_prefix_tables(text_or_empty(text_col))
    )


def tokens_in_prefix(prefix_table: ColumnOrName, num_chars: Column | int) -> Column:
    """Return the token count of the first ``num_chars`` code points, or of the full text if it is shorter."""
    return F.get(
        prefix_table, F.least(F.lit(num_chars), F.size(prefix_table) - 1).cast("int")
    )


def truncate(
    text: ColumnOrName, prefix_table: ColumnOrName, max_tokens: Column | int
) -> Column:
    """Return the longest prefix of the text that encodes to at most ``max_tokens`` tokens."""
    valid_lengths = F.transform(
        prefix_table,
        lambda num_tokens, num_chars: F.when(num_tokens <= max_tokens, num_chars),
    )
    return F.left(text_or_empty(text), F.array_max(valid_lengths))
