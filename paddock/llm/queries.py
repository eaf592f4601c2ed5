"""Corpus queries of (spark, root): one operator each over its whole table.

``root`` holds one Parquet table per name.  The digest columns stand for the
operators' real outputs, which would otherwise leave the cluster as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import bpe
from paddock.llm.exact_dedup import exact_duplicates
from paddock.llm.fill_middle import fill_in_middle, restored_text
from paddock.llm.filter_audit import audit_filters
from paddock.llm.language import identify_languages
from paddock.llm.line_dedup import drop_repeated_lines
from paddock.llm.mixing import mix_sources, word_count
from paddock.llm.near_dedup import NearDuplicates, near_duplicates
from paddock.llm.neighbours import nearest_neighbours
from paddock.llm.packing import pack_documents
from paddock.llm.toxicity import score_toxicity
from paddock.llm.url_filters import judge_urls
from paddock.sources.drops import table_path

TOXIC_FROM = 0.3


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def fold(id_col: str, folds: int, number: int) -> Column:
    """Whether a row belongs to one of ``folds`` folds by the CRC-32 of its id as text."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(folds)) == number, F.lit(False))


def toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of three folds of four."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 4, 2)
    scored = score_toxicity(docs, read_table(spark, root, "labels").filter(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose five-word shingles agree to 85 percent."""
    return near_duplicates(read_table(spark, root, "documents"), rule=NearDuplicates(percent=85))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = read_table(spark, root, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages of 50 words or more that occur earlier."""
    return drop_repeated_lines(read_table(spark, root, "documents"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The verdict of a small block and allow list on every page."""
    rules = spark.sql("""
        select * from values ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
                             ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
        as rules(host, path, verdict)""")
    return judge_urls(read_table(spark, root, "pages"), rules)


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return bpe.round_trip_digests(docs, bpe.read_vocabulary()).drop("text")


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two folds of three."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = fold("doc_id", 3, 1)
    return identify_languages(docs, ~held_out).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix with source weights 1, 2, 3 takes."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", word_count("text").alias("size"))
    return mix_sources(docs, size=F.col("size")).select(
        "row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The document that stays for every document, white space aside."""
    return exact_duplicates(read_table(spark, root, "documents"))


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens."""
    packed = pack_documents(read_table(spark, root, "documents"), bpe.read_vocabulary())
    ids = F.substring("tokens", 4 * F.col("piece.offset").cast("int") + 1, 4 * F.col("piece.length").cast("int"))
    return packed.withColumn("piece", F.explode("pieces")).select(
        "piece.doc_id", "piece.start", "piece.length", F.crc32(ids).alias("ids_crc32"), "piece.doc_tokens",
        "sequence_id", "piece.offset")


def rearranged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document, half of them rearranged to fill in the middle."""
    docs = fill_in_middle(read_table(spark, root, "documents").select("doc_id", "text"))
    digest = lambda text: F.sha2(text, 256)
    return docs.select("doc_id", "fim.n", "fim.form", "fim.prefix_chars", "fim.middle_chars",
                       digest(F.col("fim.output")).alias("output_sha256"),
                       digest(restored_text(F.col("fim.output"), F.col("fim.form"))).alias("restored_sha256"))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five quality filters remove from each source, in every order."""
    return audit_filters(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
