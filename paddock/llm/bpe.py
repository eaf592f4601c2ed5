"""Byte-pair encoding and decoding of whole texts with a public vocabulary.

A partition's distinct word pieces are merged together.  An index maps every
pair of neighbouring symbols to all its positions; the active merges are
applied in ascending rank, each to all its positions at once, and every merge
updates only the lists of the pairs that it touches.  Encoded pieces are kept
for the partition's later texts.

The vocabulary is a byte-level BPE file of the ``tokenizers`` library: texts
are cut at its special tokens, then into pieces by ``PIECES``.  Ids and decoded
texts equal that library's, without truncation or padding.

Edge cases: null text counts as empty and has no tokens; other columns pass
through unchanged.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The split pattern of byte-level BPE vocabularies.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary.

    Printable Latin-1 bytes stand for themselves, the others take the code
    points from 256 on in ascending order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class Vocabulary:
    """Token bytes, merges by rank and special tokens of one vocabulary file."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model = parts["model"]
        as_byte = {char: byte for byte, char in byte_characters().items()}
        ids: dict[str, int] = model["vocab"]
        special = {token["content"]: token["id"] for token in parts.get("added_tokens", [])}
        self.special = special
        self.bytes_of = [b""] * (1 + max([*ids.values(), *special.values()]))
        for token, number in ids.items():
            self.bytes_of[number] = bytes(as_byte[char] for char in token)
        for token, number in special.items():
            self.bytes_of[number] = token.encode()
        self.first_ids = np.array([ids[char] for _, char in sorted(byte_characters().items())], np.int32)
        merges = [merge if isinstance(merge, list) else merge.split(" ") for merge in model["merges"]]
        self.left = np.array([ids[a] for a, _ in merges], np.int64)
        self.right = np.array([ids[b] for _, b in merges], np.int64)
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)
        keys = self.left << 32 | self.right
        self.rank_of_key = np.argsort(keys, kind="stable")
        self.keys = keys[self.rank_of_key]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of symbols, -1 where they don't merge."""
        wanted = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where((self.keys[at] == wanted) & (left >= 0) & (right >= 0), self.rank_of_key[at], -1)


def merge_pieces(pieces: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all pieces in one row, and the number of each piece's ids."""
    if not pieces:
        return np.zeros(0, np.int32), np.zeros(0, np.int64)
    # One row of symbols; -1 stands between pieces, so no pair spans two.
    raw = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8)
    ends = np.cumsum([len(piece) + 1 for piece in pieces]) - 1
    symbols = vocabulary.first_ids[raw]
    symbols[ends] = -1
    following = np.arange(1, len(symbols) + 1, dtype=np.int32)
    previous = following - 2
    positions: dict[int, list[np.ndarray]] = defaultdict(list)
    active: list[int] = []

    def index(starts: np.ndarray) -> None:
        """List the pairs that begin at ``starts`` under their ranks."""
        starts = starts[(starts >= 0) & (following[starts] < len(symbols))]
        ranks = vocabulary.ranks(symbols[starts], symbols[following[starts]])
        starts, ranks = starts[ranks >= 0], ranks[ranks >= 0]
        order = np.argsort(ranks, kind="stable")
        starts, ranks = starts[order], ranks[order]
        cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()] if len(ranks) else []
        for rank, begin, end in zip(ranks[cuts].tolist(), cuts, [*cuts[1:], len(ranks)]):
            if rank not in positions:
                heapq.heappush(active, rank)
            positions[rank].append(starts[begin:end])

    index(np.arange(len(symbols)))
    while active:
        rank = heapq.heappop(active)
        left, right = vocabulary.left[rank], vocabulary.right[rank]
        at = np.unique(np.concatenate(positions.pop(rank)))
        at = at[(symbols[at] == left) & (symbols[following[at]] == right)]
        if left == right and len(at):
            # In a run of equal symbols every other pair merges, from the left.
            begins = np.concatenate([[True], following[at[:-1]] != at[1:]])
            place = np.arange(len(at))
            at = at[(place - np.maximum.accumulate(np.where(begins, place, 0))) % 2 == 0]
        if not len(at):
            continue
        gone = following[at]
        symbols[at], symbols[gone] = vocabulary.merged[rank], -2
        following[at] = following[gone]
        previous[following[gone]] = at
        index(np.unique(np.concatenate([at, previous[at]])))
    symbols = symbols[symbols != -2]
    return symbols[symbols != -1].astype(np.int32), np.diff(np.flatnonzero(symbols == -1), prepend=-1) - 1


class Encoder:
    """Encodes and decodes texts; keeps up to about ``limit`` encoded pieces."""

    def __init__(self, vocabulary: Vocabulary, limit: int = 150_000):
        self.vocabulary, self.limit = vocabulary, limit
        self.find = regex.compile(PIECES).findall
        names = sorted(vocabulary.special, key=len, reverse=True)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, names)) + ")").split if names else lambda text: [text]
        self._forget()

    def _forget(self) -> None:
        """Keep only the special tokens: piece numbers, and each piece's ids in ``ids``."""
        special = self.vocabulary.special
        self.numbers = {token: number for number, token in enumerate(special)}
        self.ids = np.array([*special.values()], np.int32)
        self.counts = np.ones(len(special), np.int64)

    def _pieces(self, text: str) -> list[str]:
        parts = self.cut(text)
        if len(parts) == 1:
            return self.find(text)
        return [piece for part in parts for piece in ([part] if part in self.vocabulary.special else self.find(part))]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.numbers) > self.limit:
            self._forget()
        split = [self._pieces(text) for text in texts]
        new = list(set().union(*split).difference(self.numbers))
        ids, counts = merge_pieces([piece.encode() for piece in new], self.vocabulary)
        self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new))))
        self.ids, self.counts = np.concatenate([self.ids, ids]), np.concatenate([self.counts, counts])
        # Copy the ids of every piece in text order, all texts at once.
        sizes = [len(pieces) for pieces in split]
        used = np.fromiter((self.numbers[piece] for pieces in split for piece in pieces), np.int64, sum(sizes))
        begins, counts = (np.cumsum(self.counts) - self.counts)[used], self.counts[used]
        ends = np.concatenate([[0], np.cumsum(counts)])
        row = self.ids[np.repeat(begins - ends[:-1], counts) + np.arange(ends[-1])]
        bounds = ends[np.cumsum([0, *sizes])].tolist()
        return [row[begin:end] for begin, end in zip(bounds, bounds[1:])]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.vocabulary.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")


def _blocks(texts: Iterable[str | None], characters: int = 1_000_000) -> Iterator[list[str]]:
    """The texts in order, in lists of about so many characters."""
    block, size = [], 0
    for text in texts:
        block.append(text or "")
        size += len(block[-1])
        if size >= characters:
            yield block
            block, size = [], 0
    yield block


def read_vocabulary(path: str | None = None) -> str:
    """The definition in a vocabulary file; by default that of TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def _column(spark: SparkSession, definition: str, schema: str, rows):
    """A column function that applies ``rows(encoder, values)`` to each batch."""
    shared = spark.sparkContext.broadcast(definition)  # one file of fixed size

    @F.pandas_udf(schema)
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(Vocabulary(shared.value))
        for values in batches:
            yield rows(encoder, values)

    return apply


def encode_texts(docs: DataFrame, definition: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Add the token ids of each text as ``ids_col``."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(Vocabulary(shared.value))
        for texts in batches:
            rows = [ids for block in _blocks(text.as_py() for text in texts) for ids in encoder.encode(block)]
            ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
            yield pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *rows]))

    return docs.withColumn(ids_col, encode(text_col))


def decode_ids(docs: DataFrame, definition: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """Add the text of each list of token ids as ``text_col``."""
    def rows(encoder: Encoder, ids: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"text": [None if x is None else encoder.decode(x) for x in ids]})

    decode = _column(docs.sparkSession, definition, "text string", rows)
    return docs.withColumn(text_col, decode(ids_col)["text"])


def round_trip_digests(docs: DataFrame, definition: str, text_col: str = "text") -> DataFrame:
    """Add (n_tokens, ids_sha256, decoded_sha256): encodes, then decodes the ids.

    The ids are hashed as little-endian unsigned 32-bit integers and the
    decoded text in UTF-8, so neither leaves the task that made it.
    """
    def rows(encoder: Encoder, texts: pd.Series) -> pd.DataFrame:
        found = []
        for block in _blocks(texts):
            for ids in encoder.encode(block):
                found.append((len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(),
                              hashlib.sha256(encoder.decode(ids).encode()).hexdigest()))
        return pd.DataFrame(found, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    digest = _column(docs.sparkSession, definition, "n_tokens bigint, ids_sha256 string, decoded_sha256 string", rows)
    return docs.withColumn("__digests", digest(text_col)).select("*", "__digests.*").drop("__digests")
