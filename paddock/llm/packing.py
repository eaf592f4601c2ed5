"""Packing documents into training sequences of equal length and similar cost.

A document of n tokens costs n plus a quadratic attention term.  Each task cuts
its documents into blocks of about ``block_tokens`` tokens and packs a block at
a time: documents in descending order of cost, each to the cheapest sequence
that still has room for it.  A document that fits nowhere, as any longer than a
sequence, fills the sequence with the most room and goes on with the rest.

A block's sequences have exactly as much room as it has tokens: full sequences,
then one for each power of two in the remainder.  So nothing is padded, and at
most eleven sequences a block are short.  Documents never leave their task:
there is no shuffle, and memory is bounded by a block and the longest text.

Edge cases: null text counts as empty, and an empty text has only its end
token; ids may be null; repeated rows are packed one by one; other columns are
ignored; an empty table gives no sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.llm.bpe import PIECES, Encoder, Vocabulary


class TokenReader:
    """Token ids of texts, equal to those of the vocabulary's own library."""

    def __init__(self, definition: str):
        self.vocabulary = Vocabulary(definition)
        special = self.vocabulary.special
        ranks = {token: number for number, token in enumerate(self.vocabulary.bytes_of)
                 if number not in special.values()}
        self.fast = tiktoken.Encoding("packing", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)
        self.slow: Encoder | None = None

    def ids(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # a run of white space too long for its pattern matcher
            self.slow = self.slow or Encoder(self.vocabulary)
            return self.slow.encode([text])[0]


def sequence_rooms(tokens: int, capacity: int) -> np.ndarray:
    """Lengths of the sequences that hold so many tokens without padding."""
    full, rest = divmod(tokens, capacity)
    return np.array([capacity] * full + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1], np.int64)


def lay_out(lengths: np.ndarray, capacity: int, quadratic: float) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) of one block's documents."""
    room = sequence_rooms(int(lengths.sum()), capacity)
    size, cost = room.copy(), np.zeros(len(room))
    pieces = []
    for document in np.argsort(-lengths, kind="stable").tolist():  # cost grows with length
        start, left = 0, int(lengths[document])
        while left:
            fits = room >= left
            at = int(np.where(fits, cost, np.inf).argmin())
            if not fits[at]:
                at = int(room.argmax())
            length = min(left, int(room[at]))
            pieces.append((document, start, length, at, int(size[at] - room[at])))
            room[at] -= length
            cost[at] += length + quadratic * length * length
            start, left = start + length, left - length
    return pieces


def pack_documents(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 2048, end_id: int = 1, width: int = 4096,
                   block_tokens: int = 4_000_000) -> DataFrame:
    """(sequence_id, tokens, pieces): one row per sequence.

    ``tokens`` holds ids as little-endian unsigned 32-bit integers; ``pieces``
    says which part of which document lies where: structs of id_col, start,
    length, doc_tokens and offset.  ``definition`` is a vocabulary file's text;
    ``end_id`` ends every document; ``width`` is the model's hidden size, from
    which attention costs length / (6 * width) as much as everything else.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)  # one file of fixed size
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    piece = T.StructType([T.StructField(id_col, docs.schema["id"].dataType),
                          *[T.StructField(name, T.LongType()) for name in ("start", "length", "doc_tokens", "offset")]])
    schema = T.StructType([T.StructField("sequence_id", T.LongType()), T.StructField("tokens", T.BinaryType()),
                           T.StructField("pieces", T.ArrayType(piece))])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = TokenReader(shared.value)
        end = np.array([end_id], np.uint32)
        number = TaskContext.get().partitionId() << 32
        ids, texts, held = [], [], 0

        def block() -> pa.RecordBatch:
            nonlocal number
            lengths = np.array([len(text) for text in texts], np.int64)
            pieces = sorted(lay_out(lengths, capacity, 1 / (6 * width)), key=lambda piece: piece[3:])
            document, start, length, sequence, offset = np.array(pieces, np.int64).T
            row = np.concatenate([texts[d][s:s + n] for d, s, n, _, _ in pieces]).astype("<u4")
            firsts = np.flatnonzero(np.diff(sequence, prepend=-1))
            begins = (np.cumsum(length) - length)[firsts]
            columns = [pa.concat_arrays(ids).take(pa.array(document)), *map(pa.array, (start, length, lengths[document], offset))]
            structs = pa.StructArray.from_arrays(columns, names=piece.fieldNames())
            numbers = number + np.arange(len(firsts))
            number += len(firsts)
            return pa.RecordBatch.from_arrays(
                [pa.array(numbers),
                 pa.Array.from_buffers(pa.binary(), len(firsts), [None, pa.py_buffer(
                     (4 * np.append(begins, len(row))).astype(np.int32)), pa.py_buffer(row)]),
                 pa.ListArray.from_arrays(pa.array(np.append(firsts, len(document)).astype(np.int32)), structs)],
                names=schema.fieldNames())

        for batch in batches:
            begin = 0
            for at, text in enumerate(batch.column("text")):
                texts.append(np.concatenate([reader.ids(text.as_py()), end]))
                held += len(texts[-1])
                if held >= block_tokens:
                    ids.append(batch.column("id").slice(begin, at + 1 - begin))
                    yield block()
                    ids, texts, held, begin = [], [], 0, at + 1
            ids.append(batch.column("id").slice(begin))
        if texts:
            yield block()

    return docs.mapInArrow(pack, schema)
