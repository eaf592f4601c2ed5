"""Packing, fill-in-the-middle and the filter audit against plain Python versions."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import defaultdict
from itertools import permutations

import numpy as np
import pytest
from tokenizers import Tokenizer

from paddock.llm import fill_middle, packing, queries
from paddock.llm.bpe import read_vocabulary

SCHEMA = "doc_id long, text string, source string, id long, part string, n int"
LONG = "one two three " * 30_000

# Texts made up for the tests: empty, blank, repeated, very long, with markers and special tokens.
TEXTS = [None, "", " ", "a", "a b", " lead and trail \n", "x<P>y", "é🙂 ü\tz ", "A B C D E", "50 % # sign", "<|endoftext|> end",
         "word " * 60, "word " * 60, "same text", "same text", "same text", LONG, LONG, " " * 300_000 + "x",
         " ".join(f"w{i}" for i in range(70)), " ".join(f"w{i}" for i in range(70))]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Documents with null and repeated ids, repeated rows and columns named like outputs."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, text, ["s", None, "", "t"][i % 4], 7, "p", 3) for i, text in enumerate(TEXTS)]
    rows += [(None, "same text", "s", 7, "p", 3), rows[13], rows[13], (3, "same text", "s", 7, "p", 3)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(2, 1, 0), (3, 1, 1), (3, 0, 0), (14, None, 1), (15, 1, None), (None, 1, 1), (99, 1, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def documents(spark, root) -> list:
    return spark.read.parquet(f"{root}/documents.parquet").collect()


def test_pieces_hold_every_id_once_without_padding(spark, root):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = defaultdict(list)
    for row in documents(spark, root):
        expected[row.doc_id].append([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 1])
    rows = queries.packed_pieces(spark, root).collect()
    sequences, covered = defaultdict(list), defaultdict(int)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
        covered[row.doc_id] += row.length
        candidates = [ids for ids in expected[row.doc_id] if len(ids) == row.doc_tokens]
        part = [np.array(ids[row.start:row.start + row.length], "<u4").tobytes() for ids in candidates]
        assert row.ids_crc32 in [zlib.crc32(ids) for ids in part]
    assert covered == {key: sum(map(len, ids)) for key, ids in expected.items()}
    short = 0
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end and length > 0
            end += length
        assert end <= 2048 and end & (end - 1) == 0
        short += end < 2048
    assert short <= 11 * 3
    starts = defaultdict(list)
    for row in rows:
        starts[row.doc_id, row.doc_tokens].append((row.start, row.length))
    for (_, tokens), pieces in starts.items():
        if len({start for start, _ in pieces}) == len(pieces):  # documents repeated as rows overlap
            ends = np.cumsum([length for _, length in sorted(pieces)]).tolist()
            assert [start for start, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] == tokens


def test_documents_go_to_the_cheapest_sequence_with_room():
    lengths = np.array([6, 5, 4, 3, 3, 2, 1])
    pieces = packing.lay_out(lengths, 8, 1.0)
    assert sorted((doc, start, length, at) for doc, start, length, at, _ in pieces) == [
        (0, 0, 6, 0), (1, 0, 5, 1), (2, 0, 4, 2), (3, 0, 3, 2), (4, 0, 3, 1), (5, 0, 2, 0), (6, 0, 1, 2)]


def test_costs_are_closer_than_in_order_of_arrival():
    lengths = np.random.default_rng(3).integers(20, 900, 4000)
    costs = np.zeros(1 + lengths.sum() // 2048 + 11)
    for _, _, length, at, _ in packing.lay_out(lengths, 2048, 1 / 2048):
        costs[at] += length + length * length / 2048
    full = costs[:lengths.sum() // 2048]
    arrival, at, room = np.zeros(len(full) + 1), 0, 2048
    for length in lengths.tolist():
        while length:
            part = min(length, room)
            arrival[at] += part + part * part / 2048
            length, room = length - part, room - part
            if not room:
                at, room = at + 1, 2048
    assert full.std() < arrival[:-1].std() / 2


def units(text: str) -> list[str]:
    return re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)


def test_rearranged_documents_equal_a_plain_version(spark, root):
    forms = set()
    found = {(row.doc_id, row.restored_sha256): row for row in queries.rearranged_documents(spark, root).collect()}
    for doc in documents(spark, root):
        text, sha = doc.text or "", lambda value: hashlib.sha256(value.encode()).hexdigest()
        row, words = found[doc.doc_id, sha(text)], units(text)
        draw = sha(f"42:{'' if doc.doc_id is None else doc.doc_id}")
        h = [int(draw[8 * k:8 * k + 8], 16) for k in range(4)]
        first, second = sorted(x % (len(words) + 1) for x in h[:2])
        prefix, middle, suffix = ("".join(words[a:b]) for a, b in ((0, first), (first, second), (second, None)))
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
            expected = ("plain", None, None, sha(text))
        elif h[3] % 100 < 80:
            expected = ("spm", len(prefix), len(middle), sha(f"<S>{suffix}<P>{prefix}<M>{middle}"))
        else:
            expected = ("psm", len(prefix), len(middle), sha(f"<P>{prefix}<S>{suffix}<M>{middle}"))
        assert (row.n, row.form, row.prefix_chars, row.middle_chars, row.output_sha256) == (len(words), *expected)
        forms.add(row.form)
    assert forms == {"plain", "spm", "psm"}


@pytest.mark.parametrize("offsets,kinds", [
    (np.arange(0, 40_000, 10), {"ArrayContainer"}),
    (np.arange(0, 393_216, 3), {"BitmapContainer"}),
    (np.concatenate([np.arange(10, 70_000), np.arange(140_000, 150_000)]), {"RunContainer"}),
    (np.concatenate([np.arange(0, 65_536, 2), [70_000, 90_001], np.arange(131_072, 190_000)]),
     {"BitmapContainer", "ArrayContainer", "RunContainer"}),
    (np.array([0]), {"ArrayContainer"})])
def test_boundary_sets_select_every_member(offsets, kinds):
    held = fill_middle.BoundarySet(offsets)
    assert {type(container).__name__ for container in held.containers} == kinds
    assert len(held) == len(offsets)
    some = range(len(offsets)) if len(offsets) < 5000 else [*range(0, len(offsets), 97), len(offsets) - 1]
    assert [held.select(k) for k in some] == [int(offsets[k]) for k in some]


def test_filter_audit_equals_a_plain_version(spark, root):
    docs = documents(spark, root)
    labels = spark.read.parquet(f"{root}/labels.parquet").collect()
    good = {row.doc_id for row in labels if row.quality == 1 and row.doc_id is not None}
    toxic = {row.doc_id for row in labels if row.toxic == 1 and row.doc_id is not None}
    failing = []
    for doc in docs:
        text = doc.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failing.append({letter for letter, fails in {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": re.search(r"[#$%&*|]", text),
            "E": doc.doc_id is not None and any((other.text or "") == text and other.doc_id is not None
                                                and other.doc_id < doc.doc_id for other in docs)}.items() if fails})
    expected = {}
    for part in {doc.source or "" for doc in docs}:
        members = [(doc.doc_id, fails) for doc, fails in zip(docs, failing) if (doc.source or "") == part]
        removals = defaultdict(int)
        for order in map("".join, permutations("ABCDE")):
            left = members
            for step, letter in enumerate(order, 1):
                out = [member for member in left if letter in member[1]]
                left = [member for member in left if letter not in member[1]]
                removals[letter] += len(out)
                every = [fails for _, fails in members if letter in fails]
                expected[part, order, step] = [len(left), len(out), len(every) - len(out), every.count({letter}),
                                               sum(key in good for key, _ in out), sum(key in toxic for key, _ in out)]
        for (owner, order, step), values in expected.items():
            if owner == part:
                values.append(removals[order[step - 1]])
    found = {tuple(row[:3]): list(row[3:]) for row in queries.filter_interactions(spark, root).collect()}
    assert found == expected


def test_empty_tables(spark, empty):
    assert queries.packed_pieces(spark, empty).count() == 0
    assert queries.rearranged_documents(spark, empty).count() == 0
    assert queries.filter_interactions(spark, empty).count() == 0


def test_text_ids_and_other_parameters(spark):
    docs = spark.createDataFrame([("b", "x y z"), ("a", None)], "name string, body string")
    packed = packing.pack_documents(docs.coalesce(1), read_vocabulary(), "name", "body", capacity=4).collect()
    assert sorted((piece.name, piece.start, piece.length) for row in packed for piece in row.pieces) == [
        ("a", 0, 1), ("b", 0, 4)]
    assert sum(len(row.tokens) for row in packed) == 4 * 5
    whole = fill_middle.fill_in_middle(docs, percent=100, id_col="name", text_col="body").select("name", "fim.form").collect()
    assert {row.name: row.form == "plain" for row in whole} == {"a": True, "b": False}
