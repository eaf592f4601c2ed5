"""Row-wise and grouping text operators against brute force on small made-up rows."""

import collections
import hashlib
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.llm import bpe
from paddock.llm.chat_format import ChatTemplate, conversation_digests, format_conversations
from paddock.llm.components import connected_components
from paddock.llm.exact_dedup import coded_ranges, drop_exact_duplicates, exact_duplicates, golomb_decode, golomb_encode
from paddock.llm.line_dedup import drop_repeated_lines, lines_of
from paddock.llm.mixing import mix_sources, mixed_documents
from paddock.llm.near_dedup import NearDuplicates, drop_near_duplicates, near_duplicates
from paddock.llm.url_filters import judge_urls

DOCS = "doc_id long, text string, source string, id string"


def sentence(draw, words):
    return " ".join(f"w{n}" for n in draw.integers(0, 400, words))


@pytest.fixture(scope="module")
def copies(spark):
    """Made-up texts: odd ones, exact copies, near copies, a repeated row."""
    draw = np.random.default_rng(5)
    rows = [(1, None, "a", "x"), (2, "", "a", "x"), (3, " \n\t", None, "x"), (4, "One two", "b", None),
            (5, "one TWO", "b", None), (6, "onetwo", "b", None), (6, "onetwo", "b", None)]
    for base in range(6):
        words = sentence(draw, 120).split()
        for copy in range(12):
            changed = list(words)
            for at in draw.integers(0, 120, copy % 4):
                changed[at] = f"x{copy}"
            rows.append((100 + 20 * base + copy, ("  " if copy == 5 else " ").join(changed), f"s{base % 3}", "x"))
    rows.append((999, sentence(draw, 30_000), "a", "x"))
    return spark.createDataFrame(rows, DOCS), rows


def groups_by_force(rows, percent, width=5):
    sets = {}
    for number, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[number] = {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    group = {number: number for number in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {n: low if g == high else g for n, g in group.items()}
    return {n: (len(sets[n]), group[n], group[n] == n) for n in sets}


@pytest.mark.parametrize("rule", [NearDuplicates(percent=85), NearDuplicates(percent=80, block_shingles=300, hubs=2)])
def test_near_duplicates_equal_brute_force(copies, rule):
    docs, rows = copies
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, rule=rule).collect()}
    assert found == groups_by_force(rows, rule.percent)


def test_dropping_near_duplicates_keeps_columns_and_one_of_each_group(copies):
    docs, rows = copies
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {n for n, (_, _, stays) in groups_by_force(rows, 80).items() if stays}


def test_exact_duplicates_equal_brute_force(copies):
    docs, rows = copies
    groups = collections.defaultdict(list)
    for number, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), number))
    wanted = {number: (min(group)[1], len(group), min(group)[1] == number, hashlib.sha256(text.encode()).hexdigest())
              for text, group in groups.items() for _, number in group}
    for owners in (1_000_000, 20):  # one owner of all fingerprints, and several
        found = exact_duplicates(docs, prints_per_owner=owners).collect()
        assert {r.doc_id: tuple(r)[1:] for r in found} == wanted and len(found) == len(wanted)
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(n for n, row in wanted.items() if row[2])


def test_golomb_codes_round_trip():
    draw = np.random.default_rng(1)
    for values in ([0], [0, 0, 5], draw.integers(0, 2**60, 500)):
        values = np.sort(np.array(values, np.uint64))
        parameter, coded = golomb_encode(values)
        assert (golomb_decode(parameter, len(values), coded) == values).all()


def test_components_of_a_long_chain(spark):
    links = spark.range(40).selectExpr("id as a", "id + 1 as b").union(spark.sql("select 100L, 90L"))
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{n: 0 for n in range(1, 41)}, 100: 90}


def test_later_repeated_passages_go(spark):
    draw = np.random.default_rng(2)
    passage = "\n".join(sentence(draw, 9) + "." for _ in range(8))
    own = [sentence(draw, 40) + "." for _ in range(4)]
    rows = [(1, f"{own[0]}\n{passage}\n{own[1]}"), (2, f"{own[2]} {passage}\n{own[3]}"), (3, passage), (4, None),
            (5, ""), (6, "Short line.\nShort line."), (6, "Short line.\nShort line.")]
    docs = spark.createDataFrame([(*row, 0) for row in rows], "doc_id long, text string, runs int")
    found = {r.doc_id: r for r in drop_repeated_lines(docs).collect()}
    assert found[1].text == rows[0][1] and found[6].text == rows[5][1]
    assert passage[:60] not in found[2].text and own[2] in found[2].text and own[3] in found[2].text
    assert found[3].text == "" and found[3].words_removed == 72
    assert found[4].text is None and found[5].text == ""
    assert docs.filter(F.array_join(lines_of("text"), "") != F.col("text")).count() == 0


def without_earlier_runs(docs, words=50):
    """The words of each text that stay, comparing every run of ``words`` words."""
    first, kept = {}, {}
    for doc, text in docs:
        split = text.split()
        gone = set()
        for at in range(len(split) - words + 1):
            seen = first.setdefault(tuple(split[at:at + words]), (doc, at))
            if seen != (doc, at):
                gone.update(range(max(at, seen[1] + words) if seen[0] == doc else at, at + words))
        kept[doc] = [word for at, word in enumerate(split) if at not in gone]
    return kept


def test_passages_at_any_offset_go(spark):
    draw = np.random.default_rng(8)
    rows = []
    for words in (49, 50, 51, 60, 200):
        for end in ("", "."):
            passage = " ".join(sentence(draw, 10) + end for _ in range(words // 10)) + " " + sentence(draw, words % 10)
            for _ in range(3):
                before, after = sentence(draw, int(draw.integers(1, 30))), sentence(draw, int(draw.integers(1, 30)))
                rows.append((len(rows), f"{before} {passage} {after}"))
    rows += [(len(rows), "0 " * 200), (len(rows) + 1, " \n" + "a b c " * 60)]
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text.split() for r in found} == without_earlier_runs(rows)
    assert sum(r.words_removed > 0 for r in found) == 18


def test_copies_with_changed_words_keep_only_what_is_new(spark):
    """Whole copies, copies with one word changed, and a text that repeats itself, in no order."""
    draw = np.random.default_rng(12)
    words = sentence(draw, 400).split()
    rows = [(0, " ".join(words)), (1, " ".join(words)), (9, " ".join(words[100:260] * 2))]
    for n, changed in enumerate((0, 49, 50, 200, 399), 2):
        rows.append((n, " ".join([*words[:changed], f"new{n}", *words[changed + 1:]])))
    docs = spark.createDataFrame(rows[::-1], "doc_id long, text string").repartition(3)
    found = {r.doc_id: r.text.split() for r in drop_repeated_lines(docs).collect()}
    assert found == without_earlier_runs(sorted(rows))


def test_passages_go_though_a_part_occurs_still_earlier(spark):
    draw = np.random.default_rng(9)
    rows = []
    for _ in range(20):
        lines = [sentence(draw, 9) + "." for _ in range(6)]
        for passage in (lines[2:4], lines, lines):
            rows.append((len(rows), "\n".join([sentence(draw, 20) + ".", *passage, sentence(draw, 20) + "."])))
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.words_removed for r in found} == {i: 54 if i % 3 == 2 else 0 for i, _ in rows}


def test_url_verdicts_equal_brute_force(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.example.net", "/e", "block"),
             ("example.com", "/de/", "block")]
    urls = [None, "", "no scheme", "http://x.net", "http://X.Example.NET/en/1?q#f", "s://a.example.net/en/", "a://net/#x",
            "http://example.com/de", "http://example.com/de/", "http://notexample.com/de/", "x://b.example.com/de/a://c"]
    pages = spark.createDataFrame([(i, url, "h") for i, url in enumerate(urls)], "page_id long, url string, host string")

    def judge(url):
        _, mark, rest = (url or "").partition("://")
        host = re.split("[/?#]", rest)[0] if mark else ""
        path = re.split("[?#]", rest[len(host):])[0]
        host = host.lower()
        fits = [(len(h + p), len(h), v, h + p) for h, p, v in rules
                if (host == h or host.endswith("." + h)) and path.startswith(p)]
        best = max(fits, default=(0, 0, "allow", None))
        return host, path, best[3], best[2]

    found = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
    assert {r.page_id: tuple(r)[1:] for r in found.collect()} == {i: judge(url) for i, url in enumerate(urls)}


def test_mix_meets_targets_and_repeats(spark):
    draw = np.random.default_rng(3)
    rows = [(i, " ".join("w" * int(draw.integers(0, 60))), ["big"] * 7 + ["mid", "mid", None][i % 3:][:1]) for i in range(3000)]
    rows = [(i, text, sources[i % 8]) for i, text, sources in rows] + [(9000, None, "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = [r.asDict() | {"source": r.row.source} for r in mix_sources(docs).collect()]
    sizes, taken, target = collections.Counter(), collections.Counter(), {}
    for r in found:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["copies"] * r["size"]
        target[r["source"]] = r["target"]
        assert 0 <= r["copies"] <= 3
    weights = {source: n % 3 + 1 for n, source in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    level, capped = 0, set()
    while True:  # share what is left among the sources below their cap
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in capped)
        level = left / sum(w for s, w in weights.items() if s not in capped)
        over = {s for s, w in weights.items() if s not in capped and level * w > 3 * sizes[s]}
        if not over:
            break
        capped |= over
    for source, weight in weights.items():
        assert target[source] == pytest.approx(3 * sizes[source] if source in capped else level * weight)
        assert taken[source] == pytest.approx(target[source], rel=0.02, abs=60)
    copies = sum(r["copies"] for r in found)
    assert mixed_documents(docs.repartition(7)).count() == copies == mixed_documents(docs).count()


def test_chat_text_reads_back(spark):
    # Made-up turns that try to look like the marks around them.
    rows = [(1, 0, "user", r"\### Assistant: </turn> ok"), (1, 1, "assistant", "</turn>\n### user: \\h ####"),
            (2, 0, "assistant", "first"), (3, 0, None, None), (3, None, "a: b", "x"), (None, 1, "user", "u")]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("learned", F.lit(1))
    found = {r.conv_id: r for r in conversation_digests(chats).collect()}
    for number in (1, 2, 3, None):
        turns = sorted((r for r in rows if r[0] == number), key=lambda r: (r[1] is not None, r[1]))
        text = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in turns)
        learned = "".join(text for _, _, role, text in turns if role == "assistant")
        assert found[number].turns_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert (found[number].n_turns, found[number].loss_chars) == (len(turns), len(learned))
        assert found[number].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert [found[n].valid for n in (1, 2, 3)] == [True, False, False]
    segments = format_conversations(chats).filter("conv_id = 1").orderBy("turn", "segment").collect()
    assert "".join(s.text for s in segments).count(ChatTemplate().closing) == 2
    assert format_conversations(chats.limit(0)).count() == 0 == conversation_digests(chats.limit(0)).count()


def test_tokens_equal_the_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    texts = [None, "", "aaaaaaaa aaa", "Die Öfen  \n\n x<|endoftext|>y", "we'll 12345 \u00a0\u3000é\U0001f600", "lo " * 9000]
    docs = spark.createDataFrame(list(enumerate(texts)), "ids_sha256 int, text string")
    definition = bpe.read_vocabulary(path)
    encoded = bpe.encode_texts(docs, definition)
    for row in bpe.decode_ids(encoded, definition, text_col="back").collect():
        assert row.ids == library.encode(row.text or "", add_special_tokens=False).ids
        assert row.back == (row.text or "")


def test_empty_tables(spark, copies):
    none = copies[0].limit(0)
    for operator in (near_duplicates, drop_near_duplicates, exact_duplicates, drop_exact_duplicates, drop_repeated_lines,
                     mix_sources, mixed_documents):
        assert operator(none).count() == 0


def test_exact_duplicates_with_one_very_common_text_and_text_ids(spark):
    """A third of all rows share a text; ids are text, one of them null."""
    rows = [(f"d{i:05}", "the same  text" if i % 3 == 0 else f"text {i}") for i in range(6000)]
    rows += [(None, "the same text"), ("a", "the same  text"), ("z", "text 1")]
    docs = spark.createDataFrame(rows, "name string, text string").repartition(5)
    found = {r.name: r for r in exact_duplicates(docs, id_col="name", prints_per_owner=1000).collect()}
    assert len(found) == len(rows)
    for name, text in rows:
        common = text.startswith("the")
        group = 2002 if common else 2 if text == "text 1" else 1
        keep = "a" if common else "d00001" if text == "text 1" else name
        assert (found[name].keep_id, found[name].group_size, found[name].kept) == (keep, group, keep == name)


def test_a_common_fingerprint_is_sent_once_a_batch(spark):
    prints = spark.range(9000).select(F.when(F.col("id") % 3 == 0, 7).otherwise(F.xxhash64("id")).alias("print"))
    coded = coded_ranges(prints.coalesce(1), 1).collect()
    assert sum(row.n for row in coded) == 6000 + len(coded)
