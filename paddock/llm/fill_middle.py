"""Fill-in-the-middle: texts rearranged so that a model learns to insert.

A text is cut at two random word ends into prefix, middle and suffix, and
written with the middle last.  The places where a word ends form a boundary set
of compressed containers, one for each 65,536 offsets: a sorted array, a bitmap
or a list of runs, whichever is smallest.  Cumulative cardinalities lead to the
container of the k-th boundary, and a select inside it gives the offset.

A word takes the white space before it; white space at the end is a word of its
own.  The random numbers come from a hash of the seed and the id, so a document
is always cut alike, wherever it lies.

Edge cases: null text counts as empty; empty texts and texts that contain a
marker stay plain, so that every output can be turned back; a null id counts as
empty text; repeated rows are cut alike; other columns pass through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPAN = 1 << 16
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


class ArrayContainer:
    """Sorted offsets as they are: for few values."""

    def __init__(self, values: np.ndarray):
        self.values = values.astype(np.uint16)

    def select(self, k: int) -> int:
        return int(self.values[k])


class BitmapContainer:
    """One bit for each offset, and the number of bits before each byte."""

    def __init__(self, values: np.ndarray):
        bits = np.zeros(SPAN, np.uint8)
        bits[values] = 1
        self.bits = np.packbits(bits)
        self.until = np.cumsum(np.bitwise_count(self.bits), dtype=np.int64)

    def select(self, k: int) -> int:
        byte = int(np.searchsorted(self.until, k, "right"))
        before = int(self.until[byte - 1]) if byte else 0
        return 8 * byte + int(np.flatnonzero(np.unpackbits(self.bits[byte:byte + 1]))[k - before])


class RunContainer:
    """First offset and cumulative length of each run of neighbours."""

    def __init__(self, values: np.ndarray):
        first = np.flatnonzero(np.diff(values, prepend=-2) != 1)
        self.starts = values[first].astype(np.uint16)
        self.until = np.append(first[1:], len(values))

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.until, k, "right"))
        return int(self.starts[run]) + k - (int(self.until[run - 1]) if run else 0)


class BoundarySet:
    """A set of offsets that finds its k-th member without unpacking."""

    def __init__(self, offsets: np.ndarray):
        """``offsets`` ascend strictly."""
        high = offsets // SPAN
        firsts = np.flatnonzero(np.diff(high, prepend=-1))
        self.bases = high[firsts] * SPAN
        self.until = np.append(firsts[1:], len(offsets))  # members up to the end of each container
        self.containers = [self._container(offsets[begin:end] % SPAN) for begin, end in zip(firsts, self.until)]

    @staticmethod
    def _container(values: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
        runs = 1 + np.count_nonzero(np.diff(values) != 1)
        sizes = {ArrayContainer: 2 * len(values), BitmapContainer: SPAN // 8, RunContainer: 4 * runs}
        return min(sizes, key=sizes.get)(values)

    def __len__(self) -> int:
        return int(self.until[-1]) if len(self.until) else 0

    def select(self, k: int) -> int:
        """The k-th smallest member, from 0."""
        at = int(np.searchsorted(self.until, k, "right"))
        return int(self.bases[at]) + self.containers[at].select(k - (int(self.until[at - 1]) if at else 0))


def word_boundaries(text: str) -> BoundarySet:
    """Offset 0 and the end of each word, in code points."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    inside = (codes != 32) & (codes - np.uint32(9) > 4)
    ends = inside & ~np.append(inside[1:], False)
    ends[-1:] = True
    return BoundarySet(np.concatenate([[0], np.flatnonzero(ends) + 1]))


CUTS = T.StructType([T.StructField("n", T.LongType()), T.StructField("first", T.IntegerType()),
                     T.StructField("second", T.IntegerType())])


@F.arrow_udf(CUTS)
def _cuts(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Words of each text, and the offsets of its two cuts."""
    for texts, *draws in batches:
        found = []
        for text, one, other in zip(texts, *(draw.to_numpy(zero_copy_only=False).tolist() for draw in draws)):
            ends = word_boundaries(text.as_py())
            first, second = sorted((one % len(ends), other % len(ends)))
            found.append((len(ends) - 1, ends.select(first), ends.select(second)))
        n, first, second = zip(*found) if found else ((), (), ())
        yield pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), pa.array(first, pa.int32()), pa.array(second, pa.int32())], ["n", "first", "second"])


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80,
                   id_col: str = "doc_id", text_col: str = "text", into: str = "fim") -> DataFrame:
    """``docs`` with the column ``into``, which replaces one of that name.

    It is a struct of n (words), form, prefix_chars, middle_chars (null for
    plain texts) and output.  ``percent`` of the texts are rearranged, and
    ``suffix_first_percent`` of those begin with the suffix (form spm), the
    others with the prefix (psm).
    """
    text = F.coalesce(text_col, F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    cuts = _cuts(text, draw[0], draw[1])
    stays = (text == "") | text.rlike("<[PSM]>") | (draw[2] % 100 >= percent)
    form = F.when(stays, "plain").when(draw[3] % 100 < suffix_first_percent, "spm").otherwise("psm")
    prefix = F.substring(text, F.lit(1), cuts["first"])
    middle = F.substring(text, cuts["first"] + 1, cuts["second"] - cuts["first"])
    suffix = F.substring(text, cuts["second"] + 1, F.char_length(text))
    output = (F.when(form == "plain", text)
              .when(form == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)))
    return docs.withColumn(into, F.struct(
        cuts["n"].alias("n"), form.alias("form"),
        F.when(~stays, cuts["first"].cast("long")).alias("prefix_chars"),
        F.when(~stays, (cuts["second"] - cuts["first"]).cast("long")).alias("middle_chars"), output.alias("output")))


def restored_text(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    parts = F.split(output, "<[PSM]>")
    return (F.when(form == "plain", output).when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .otherwise(F.concat(parts[2], parts[3], parts[1])))
