"""Helpers shared by the operators: Arrow batches with extra columns, staged tables and label joins."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """The path of a public tokenizer's file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def texts(batch: pa.RecordBatch, name: str = "text") -> list[str]:
    """The batch's texts, null as empty."""
    return [t or "" for t in batch.column(batch.schema.get_field_index(name)).to_pylist()]


def raw_texts(batch: pa.RecordBatch, name: str = "text") -> list[bytes]:
    """The batch's texts as UTF-8, null as empty."""
    column = batch.column(batch.schema.get_field_index(name)).cast(pa.binary())
    return [t or b"" for t in column.to_pylist()]


def with_batch_columns(df: DataFrame, added: StructType,
                       compute: Callable[[pa.RecordBatch], list[pa.Array]]) -> DataFrame:
    """``df`` with the columns that ``compute`` returns for each Arrow batch.

    An input column that has the name of an added one is replaced.
    """
    taken = {f.name.lower() for f in added}
    kept = [i for i, f in enumerate(df.schema) if f.name.lower() not in taken]
    schema = StructType([df.schema[i] for i in kept] + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(i) for i in kept] + compute(batch), names=schema.names)

    return df.mapInArrow(run, schema)


def held_out(doc_id: str, modulus: int, remainder: int) -> Column:
    """True for documents kept out of training: the CRC-32 of the id as text leaves ``remainder``."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % modulus == remainder, F.lit(False))
