"""Repeated passages across documents, found word by word.

Every run of ``min_words`` words that occurs earlier in the corpus is deleted,
wherever it starts in a line or sentence.  White space is not compared.

1. Every word is hashed; of each window of neighbouring words the one with the
   least hash is an anchor, and the hash of the words from there on is its
   fingerprint.  Any repeated run is certain to share one.
2. A fingerprint that occurs more than once is extended both ways, over all runs
   that can hold it.  Where that whole stretch occurs in an earlier document, it is
   deleted as one; this settles the inside of long passages and whole copies.
3. Around the fingerprints left, which lie where passages begin or end, every run
   of ``min_words`` words is joined with its first occurrence (the least id, then
   the first position), not with all others, so a passage in a third of all
   documents costs one row per run.
4. Deleted stretches that overlap or touch are one passage.

Words are compared by two 64-bit hashes: of a fingerprint and the whole stretch
around it, or of the two halves of a run.

All steps are DataFrame functions.

Edge cases: null text stays null and empty text empty; repeated rows (same id
and text) are one document and keep the same text; rows that share an id only
are different documents, ordered by a hash of their text; null ids come first;
a run that overlaps its own first occurrence leaves that occurrence whole;
other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.storage import store

# Up to eleven words that neither end a sentence nor a line, one more word, and the white space after it.
LINE = r"(?=[\s\S])\s*+(?:\S*+(?<![.!?])[^\S\n]++){0,11}+\S*+\s*+"
WHITE_SPACE = " \t\n\x0b\x0c\r"


def lines_of(text: str | Column) -> Column:
    """The lines of a text, cut after sentences and after twelve words without an end; joined, they are the text."""
    return F.regexp_extract_all(text, F.lit(LINE), F.lit(0))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is computed once a row however often lambdas read it."""
    return F.transform(F.array(value), use)[0]


def _words(text: str) -> Column:
    return F.split(F.btrim(text, F.lit(WHITE_SPACE)), r"\s+")


def _least(values: Column, window: int) -> Column:
    """The least of each ``window`` neighbouring values, a power of two."""
    if window == 1:
        return values
    half = window // 2
    return _with(_least(values, half), lambda values: F.zip_with(
        F.slice(values, 1, F.size(values) - half), F.slice(values, half + 1, F.size(values)), lambda one, other: F.least(one, other)))


def _anchors(words: Column, window: int) -> Column:
    """The places of the words with the least hash of each ``window`` neighbouring words."""
    # The place in the low half, so that the least value tells where it stands.
    placed = F.transform(words, lambda word, i: F.xxhash64(word).bitwiseAND(F.lit(-1 << 32)).bitwiseOR((i + 1).cast("long")))
    return F.transform(F.array_distinct(_least(placed, window)), lambda value: value.bitwiseAND(F.lit((1 << 32) - 1)).cast("int"))


def _fingerprints(docs: DataFrame, min_words: int) -> DataFrame:
    """(id, print, place, start, end, fingerprint, around) of every anchor.

    The runs that hold a fingerprint's words lie between ``start`` and ``end``;
    ``around`` is the hash of all words there.
    """
    window = 1 << (2 * min_words // 3).bit_length() - 1
    print_words = min_words + 1 - window

    def marks(words: Column) -> Column:
        anchors = _anchors(F.slice(words, 1, F.size(words) + 1 - print_words), window)
        return F.transform(anchors, lambda place: _with(
            F.struct(F.greatest(F.lit(1), place + print_words - min_words).alias("start"),
                     F.least(F.size(words), place + min_words - 1).alias("end")),
            lambda span: F.struct(
                place.alias("place"), span["start"].alias("start"), span["end"].alias("end"),
                F.xxhash64(F.slice(words, place, print_words)).alias("fingerprint"),
                F.xxhash64(place - span["start"], F.slice(words, span["start"], span["end"] - span["start"] + 1)).alias("around"))))

    found = _with(_words("text"), lambda words: F.when(F.size(words) >= min_words, marks(words)))
    return _rows(docs.select("id", F.xxhash64("text").alias("print"), found.alias("found")))


def _rows(found: DataFrame) -> DataFrame:
    """(id, print, ...): a row for each struct of ``found``.

    For a plain ``inline`` the planner would first filter out empty arrays, and
    compute every array again for that.
    """
    return found.select("id", "print", F.inline_outer("found")).filter(F.col("start").isNotNull())


def _of_document(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """``docs`` with what was found for their ids and texts."""
    found = found.withColumnsRenamed({"id": "own_id", "print": "own_print"})
    return docs.join(found, F.col("id").eqNullSafe(F.col("own_id")) & (F.xxhash64("text") == F.col("own_print")), how)


def _more_than_once(rows: DataFrame, label: str) -> DataFrame:
    """The rows whose fingerprint occurs more than once."""
    repeated = store(rows.groupBy("fingerprint").agg(F.count("*").alias("n")).filter("n > 1").drop("n"), label)
    return rows.join(repeated, "fingerprint", "left_semi")


def _runs_around(docs: DataFrame, places: DataFrame, min_words: int) -> DataFrame:
    """(id, print, start, run, rest): the runs of ``min_words`` words that hold the fingerprints at ``places``.

    ``run`` and ``rest`` are the hashes of a run's two halves.
    """
    half = min_words // 2
    places = places.groupBy("id", "print").agg(F.collect_set(F.struct("start", "place", "end")).alias("places"))

    def runs(words: Column) -> Column:
        starts = F.array_distinct(F.flatten(F.transform("places", lambda place: F.sequence(
            place["start"], F.least(place["place"], place["end"] + 1 - min_words)))))
        return F.transform(starts, lambda start: F.struct(
            start.alias("start"), F.xxhash64(F.slice(words, start, half)).alias("run"),
            F.xxhash64(F.slice(words, start + half, min_words - half)).alias("rest")))

    return _rows(_of_document(docs, places, "inner")
                 .select("id", F.col("own_print").alias("print"), _with(_words("text"), runs).alias("found")))


def repeated_spans(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """(id, print, spans): word ranges of each document that occur earlier.

    ``docs`` has the columns id and text; ``print`` is the text's 64-bit hash.
    """
    document = F.struct("id", "print")
    # Stored, so that the joins below can split the rows of a very common passage.
    places = store(_more_than_once(store(_fingerprints(docs, min_words), "fingerprints"), "repeated-fingerprints"), "repeated-places")
    first = store(places.groupBy("fingerprint", "around").agg(F.min(document).alias("first"), F.count("*").alias("n"))
                  .filter("n > 1").drop("n"), "first-places")
    places = store(places.join(first, ["fingerprint", "around"], "left").select(
        "id", "print", "place", "start", "end", "fingerprint", (F.col("first").isNotNull() & ~document.eqNullSafe(F.col("first"))).alias("earlier")),
        "extended-places")

    runs = store(_runs_around(docs, _more_than_once(places.filter("not earlier"), "open-fingerprints"), min_words), "candidate-runs")
    first = store(runs.groupBy("run", "rest").agg(F.min(F.struct("id", "print", "start")).alias("first"), F.count("*").alias("n"))
                  .filter("n > 1").drop("n"), "first-runs")
    same = document.eqNullSafe(F.struct("first.id", "first.print"))
    after_first = F.when(same, F.greatest("start", F.col("first.start") + min_words)).otherwise(F.col("start"))
    later = (runs.join(first, ["run", "rest"]).filter(~(same & (F.col("start") == F.col("first.start"))))
             .select("id", "print", after_first.alias("start"), (F.col("start") + min_words - 1).alias("end")))
    return (places.filter("earlier").select("id", "print", "start", "end").unionByName(later)
            .groupBy("id", "print").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")))


def _runs(spans: str) -> Column:
    """Sorted spans, those that overlap or touch joined into one."""
    def add(runs: Column, span: Column) -> Column:
        last = F.element_at(runs, -1)
        joined = F.concat(F.slice(runs, 1, F.size(runs) - 1), F.array(
            F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))))
        return F.when((F.size(runs) > 0) & (F.try_element_at(runs, F.lit(-1))["end"] + 1 >= span["start"]), joined
                      ).otherwise(F.concat(runs, F.array(span)))
    return F.aggregate(spans, F.slice(spans, 1, 0), add)


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50) -> DataFrame:
    """(id_col, lines_removed, words_removed, text_col) of every document.

    ``min_words`` is at least 2.  A line of which only a part is deleted counts as removed.
    """
    if min_words < 2:
        raise ValueError("min_words must be at least 2")
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    runs = store(repeated_spans(docs, min_words).withColumn("runs", _runs("spans")).drop("spans"), "repeated-runs")

    def without_runs(words: Column) -> Column:
        part = lambda start, end: F.array_join(F.slice(words, start, end - start + 1), "")
        kept = F.zip_with(F.concat(F.array(F.lit(0)), F.col("runs.end")), F.concat(F.col("runs.start"), F.array(F.size(words) + 1)),
                          lambda end, start: part(end + 1, start - 1))
        return F.struct(F.transform("runs", lambda run: F.size(lines_of(part(run["start"], run["end"])))).alias("lines"),
                        F.array_join(kept, "").alias("text"))

    words = F.regexp_extract_all("text", F.lit(r"\s*+\S++\s*+"), F.lit(0))
    cleaned = _of_document(docs, runs, "left").withColumn("cleaned", F.when(F.col("runs").isNotNull(), _with(words, without_runs)))
    total = lambda values, value: F.coalesce(F.aggregate(values, F.lit(0), lambda sum_, x: sum_ + value(x)), F.lit(0))
    return cleaned.select(
        F.col("id").alias(id_col), total("cleaned.lines", lambda lines: lines).alias("lines_removed"),
        total("runs", lambda run: run["end"] - run["start"] + 1).alias("words_removed"),
        F.coalesce("cleaned.text", "text").alias(text_col))
