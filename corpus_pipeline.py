"""A corpus pipeline in stages: identify, deduplicate, mix and tokenise documents.

Every stage takes (spark, docs, root) and returns what it keeps, with the
columns of ``docs``; the last returns tokens.  ``run`` stores each stage's
result as Parquet and gives it to the next one.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import bpe
from paddock.llm.exact_dedup import drop_exact_duplicates
from paddock.llm.language import UNDETERMINED, identify_languages
from paddock.llm.mixing import mixed_documents
from paddock.llm.near_dedup import drop_near_duplicates
from paddock.llm.queries import read_table
from paddock.llm.storage import store


# Rows that Spark hands to a Python worker at once.  Texts are long, and the default
# of 10,000 rows would keep tens of megabytes of them in several copies.
BATCH_ROWS = "1000"


def with_small_batches(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """The stage, run in a session that hands texts over in small batches."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
        return stage(spark, docs, root)
    return run_stage


@with_small_batches
def identify(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a recognisable language; fill in missing labels.

    Null, empty and letterless texts have none.
    """
    found = identify_languages(docs, F.col("lang").isNotNull()).filter(F.col("lang_pred") != UNDETERMINED)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


@with_small_batches
def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one of the documents that differ in white space at most: the longest, then the least id.

    Null counts as empty, so one of all null and empty texts stays; of repeated
    rows, one stays.
    """
    return drop_exact_duplicates(docs)


@with_small_batches
def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate group (similarity 0.8): that with the least id.

    Texts without words have no near duplicates and stay.
    """
    return drop_near_duplicates(docs)


@with_small_batches
def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take documents so that the sources' words follow the weights 1, 2, 3.

    A document may be taken up to three times; those without words are left out.
    A null source is a source of its own.
    """
    return mixed_documents(docs)


@with_small_batches
def tokenise(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode the documents; returns (doc_id, lang, source, ids), without ids for null texts."""
    return bpe.encode_texts(docs, bpe.read_vocabulary()).select("doc_id", "lang", "source", "ids")


STAGES = [
    ("identify languages", identify),
    ("drop exact copies", drop_copies),
    ("drop near copies", drop_near_copies),
    ("mix sources", mix),
    ("tokenise", tokenise),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, root), "corpus-" + name.replace(" ", "-"))
    return docs
