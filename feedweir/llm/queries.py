"""Queries that run each operator on a full table in a corpus directory with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedweir.llm.bpe import BytePairCodec, encode, tokenizer_file
from feedweir.llm.corpus import in_fold, read_table
from feedweir.llm.html_text import extract_main_text
from feedweir.llm.jaccard_join import cluster_near_duplicates
from feedweir.llm.language_model import fit_language_model, score_documents
from feedweir.llm.mixing import (
    SourceMixer,
    cyclic_weights,
    document_sizes,
    summarize_sampling,
)
from feedweir.llm.quality import evaluate_quality
from feedweir.llm.token_counts import WordPieceCounter, count_tokens, read_pieces
from feedweir.llm.top_k import quantize, top_k_search
from feedweir.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

VOCABULARY_FILE = "byte_bpe_50k.json"
SOURCE_WEIGHTS = cyclic_weights((1, 2, 3))

# (number of folds, index of the fold held out from training)
_TOXICITY_FOLD = (4, 2)
_LANGUAGE_FOLD = (7, 2)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents outside the held-out fold."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(*_TOXICITY_FOLD))
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out from training."""
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", in_fold(*_TOXICITY_FOLD).alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix the size of the corpus.

    Sources get weights 1, 2 and 3 round-robin, and upsampling is capped at 3x. Rows with the same
    id and source, including nulls, count as one document.
    """
    sizes = document_sizes(read_table(spark, data_dir, "documents"))
    mixer = SourceMixer(sizes, SOURCE_WEIGHTS)
    summary = mixer.with_targets(summarize_sampling(sizes, mixer.emit(sizes)))
    return summary.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document log10 probabilities from a suffix tree model trained on 6 of 7 folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(*_LANGUAGE_FOLD)
    scores = score_documents(docs, fit_language_model(docs.filter(~held_out)))
    return scores.select(
        "doc_id", held_out.alias("held_out"), *scores.drop("doc_id").columns
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens using greedy longest-match WordPiece tokenization."""
    counter = WordPieceCounter(
        read_pieces(tokenizer_file(VOCABULARY_FILE, tokenizer_dir))
    )
    token_counts = count_tokens(read_table(spark, data_dir, "documents"), counter)
    return token_counts.select("doc_id", "n_tokens", "n_words", "n_unknown")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    codec = BytePairCodec(tokenizer_file(VOCABULARY_FILE, tokenizer_dir))
    return encode(
        read_table(spark, data_dir, "documents"), codec, and_decode=True
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and neighbour count at similarity >= 0.8."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th vector by quantized inner product."""
    vector = quantize(col("embedding"), 256).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return top_k_search(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, base rule result and quality filter decision."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    results = evaluate_quality(read_table(spark, data_dir, "documents"))
    return results.select("doc_id", *count_columns, "base_failed", "kept", "distance")
