"""From raw documents to packed training sequences, stage by stage.

Every stage takes ``(spark, docs, sf_dir)``: what the stage before it kept, and
the folder of the stored tables. All but the last return the columns of
``documents``. Each result is written to the shared work folder and read again,
so a stage never repeats the ones before it and a lost executor costs one stage
at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfacts.llm.common import held_out, table, tokenizer_file
from docfacts.llm.fingerprints import drop_near_duplicates
from docfacts.llm.mixing import mix_documents
from docfacts.llm.packing import pack_documents
from docfacts.llm.quality_classifier import fit_quality, with_quality
from docfacts.llm.repeats import drop_repeats
from docfacts.session import staged

IDS_IN_ORDER = 1 << 17  # a few blocks of the mixture
REMEMBERED_WORDS = 100_000  # fewer than packing alone would keep, as the same workers run the other stages


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    labels = table(spark, sf_dir, "labels").filter(~held_out("doc_id", 3, 1))
    scored = with_quality(docs.withColumnRenamed("score", "_score"), fit_quality(docs, labels))
    return scored.filter(F.col("score") >= 0.5).drop("score").withColumnRenamed("_score", "score").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the long strings that they share."""
    return drop_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents, sources interleaved by their target weights."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents, with their token ids, in sequences of at most 2,048 ids that follow the mixture.

    Stored documents come back in any order, so the mixture's is restored first.
    """
    return pack_documents(mix_documents(docs), tokenizer_file("word_bpe_49k.json"), ids_in_order=IDS_IN_ORDER,
                          max_parts=REMEMBERED_WORDS)


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated strings", cut_repeated_strings),
    ("mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the stored documents."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
