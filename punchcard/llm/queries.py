"""Training-data jobs over the tables of a folder: each takes ``(spark, base)`` and covers every row.

``base`` holds ``documents``, ``labels``, ``benchmark``, ``embeddings`` and
``pages`` as Parquet. Jobs
that need a tokenizer read its file from the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from punchcard.llm.boilerplate import remove_boilerplate
from punchcard.llm.hamming_search import nearest_codes
from punchcard.llm.language import learn_languages, predict_languages
from punchcard.llm.licenses import find_licenses
from punchcard.llm.mixing import mix_plan
from punchcard.llm.near_text import near_duplicates
from punchcard.llm.near_vectors import near_vectors
from punchcard.llm.packing import pack
from punchcard.llm.page_text import page_texts
from punchcard.llm.resampling import importance_draw
from punchcard.llm.token_counts import token_counts
from punchcard.llm.toxicity import learn_toxicity, toxicity_scores
from punchcard.sources.tables import read_table

#: Longest document, in tokens, that fits a short training context.
TOKEN_LIMIT = 512


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _fold(folds: int) -> Column:
    """A fixed fold from 0 for each document, by which texts are kept out of training."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document; every fifth is held out of training."""
    documents = read_table(spark, base, "documents")
    labels = read_table(spark, base, "labels").where(_fold(5) != 0)
    scored = toxicity_scores(documents.select("doc_id", "text"), learn_toxicity(documents, labels))
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Words that a training mix takes of each document, and where in training its copies are due."""
    documents = read_table(spark, base, "documents").select("doc_id", "source", "text")
    return mix_plan(documents).select("doc_id", "size", "source_size", "target", "taken", "positions")


def documents_without_boilerplate(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the lines that many sources repeat."""
    documents = read_table(spark, base, "documents").select("doc_id", "source", "text")
    return remove_boilerplate(documents).select("doc_id", "text", "lines_removed")


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """License notices found in the documents."""
    return find_licenses(read_table(spark, base, "documents"))


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a short context."""
    counts = token_counts(read_table(spark, base, "documents"), tokenizer_file())
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share four fifths of their runs of four words."""
    return near_duplicates(read_table(spark, base, "documents"), shingle_words=4, percent=80)


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The ten nearest binary codes for every twentieth embedding."""
    embeddings = read_table(spark, base, "embeddings")
    return nearest_codes(embeddings, embeddings.where(F.col("vec_id") % 20 == 0), k=10)


def near_duplicate_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Groups of embeddings with equal label and a cosine of at least 0.93."""
    return near_vectors(read_table(spark, base, "embeddings"), cosine=0.93)


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document; one in three is held out of training."""
    documents = read_table(spark, base, "documents")
    model = learn_languages(documents.where(_fold(3) != 1))
    predicted = predict_languages(documents.select("doc_id", "text"), model)
    return predicted.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, with a checksum of each piece's ids."""
    pieces = pack(read_table(spark, base, "documents"), tokenizer_file(), length=2048, end_id=1)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def benchmark_like_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's likeness to the benchmark, and the tenth of the longer ones that is drawn by it."""
    return importance_draw(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"), percent=10, least_words=20)


def main_texts_of_pages(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every web page, without menus, adverts and other boilerplate."""
    return page_texts(read_table(spark, base, "pages")).withColumn("n_chars", F.length("text").cast("long"))
