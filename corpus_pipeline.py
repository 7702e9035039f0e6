"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, as written to the
shared folder, so a lost executor never costs more than the current stage.

The toxicity stage scores null and empty texts as texts without words, both
steps against repetition keep them, and the mix leaves them out. Rows repeated
under one ``doc_id`` all stay. Further columns of any name are carried through
to the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punchcard.llm.boilerplate import remove_boilerplate
from punchcard.llm.mixing import mixed
from punchcard.llm.near_text import near_duplicates
from punchcard.llm.packing import pack
from punchcard.llm.queries import tokenizer_file
from punchcard.llm.toxicity import learn_toxicity, toxicity_scores
from punchcard.plans.workspace import stored
from punchcard.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below one half; the rest go. A text without words gets the score of an empty one."""
    model = learn_toxicity(docs, read_table(spark, sf_dir, "labels"))
    free = max(docs.columns, key=len) + "_score"  # longer than any column's name
    return toxicity_scores(docs, model, into=free).where(F.col(free) < 0.5).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that many sources repeat; ``n_chars`` follows the text."""
    clean = remove_boilerplate(docs)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates; texts without words all stay."""
    others = near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: documents repeated or left out to meet their source's target, in training order."""
    return mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packed sequences in the order of the files of ``docs``, which is the order of training."""
    part = None
    if docs.inputFiles():
        part = F.format_string("%s %020d", "_metadata.file_path", "_metadata.file_block_start")
    return pack(docs, tokenizer_file(), part=part)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
