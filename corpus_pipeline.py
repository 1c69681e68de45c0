"""Turns a raw corpus into tokenised training data, stage by stage.

Every stage takes the documents its predecessor kept, written as Parquet and read again,
and all but the last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirescope.llm.bpe import TOKENIZER_FILE, default_tokenizer, encode_documents
from hirescope.llm.minhash import without_near_duplicates
from hirescope.llm.mixing import mixed_documents
from hirescope.llm.pii import mask_personal_data
from hirescope.llm.quality import clean_documents
from hirescope.llm.store import saved


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject junk and depleted documents and remove their host's boilerplate lines."""
    return clean_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return mask_personal_data(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents once, repeatedly or not at all, so that sources reach their weights."""
    return mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return encode_documents(docs, default_tokenizer(TOKENIZER_FILE))


STAGES = [
    ("quality rules", clean),
    ("near-duplicates", deduplicate),
    ("personal data", mask),
    ("source mix", mix),
    ("token ids", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
