"""Prepare a raw corpus for training: filter, deduplicate, resample and tokenize it.

Each stage takes a Spark session, the previous stage's output, and the corpus directory.
All stages except the last preserve the document schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from feedweir.cluster import write_aside
from feedweir.llm.bpe import BytePairCodec, encode, tokenizer_file
from feedweir.llm.corpus import read_table
from feedweir.llm.jaccard_join import drop_near_duplicates
from feedweir.llm.mixing import mix_sources
from feedweir.llm.quality import filter_by_quality
from feedweir.llm.queries import SOURCE_WEIGHTS, VOCABULARY_FILE, toxicity_model
from feedweir.llm.toxicity import drop_toxic


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or outliers for their language and source."""
    return filter_by_quality(docs)


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus's labelled data."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id per group."""
    return drop_near_duplicates(docs)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its weight. Repeated rows keep their ``doc_id``."""
    return mix_sources(docs, SOURCE_WEIGHTS)


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its packed token ``ids``, token count and checksums for auditing.

    ``decoded_sha256`` is the checksum of the text decoded from the ids.
    """
    encoded = encode(
        docs, BytePairCodec(tokenizer_file(VOCABULARY_FILE)), and_decode=True
    )
    checksums = {f"{name}_sha256": sha2(name, 256) for name in ("ids", "decoded")}
    return encoded.withColumns(checksums).drop("text", "decoded")


STAGES = [
    ("quality_rules", quality_rules),
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("mixing", mixing),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, writing each stage's output to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = write_aside(stage(spark, docs, sf_dir))
    return docs
