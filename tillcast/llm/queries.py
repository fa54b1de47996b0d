"""Queries that run each operator with its production settings on the full tables in a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.bpe import encode_documents
from tillcast.llm.documents import text_bytes
from tillcast.llm.embedding_dedup import link_similar_vectors
from tillcast.llm.jaccard_join import link_similar_documents
from tillcast.llm.language_id import train_language_model
from tillcast.llm.mixing import MixResult, mix_sources
from tillcast.llm.quality import evaluate_quality
from tillcast.llm.sharding import shard_documents
from tillcast.llm.substring_dedup import remove_duplicate_passages
from tillcast.llm.suffix_dedup import remove_duplicate_bytes
from tillcast.llm.token_counts import count_tokens
from tillcast.llm.vocabulary import get_tokenizer_path
from tillcast.sources.filesystem import Folder

COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 1024


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(Folder(spark, folder).path("documents.parquet"))


def build_production_mix(docs: DataFrame) -> MixResult:
    """Build a mix of 1.5x the corpus, cycling source weights 5, 2, 1, with at most two epochs."""
    return mix_sources(docs, (5, 2, 1), budget=1.5, max_repeats=2)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word count in the production mix, along with its source's target."""
    return build_production_mix(read_documents(spark, folder)).documents


def embedding_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's links, component and keep flag at a cosine similarity of 0.95."""
    embeddings = spark.read.parquet(Folder(spark, folder).path("embeddings.parquet"))
    return link_similar_vectors(embeddings, threshold=0.95)


def quality_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts and whether it passes the fixed rules and the outlier test."""
    return evaluate_quality(read_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )


def kd_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 40 shards of similar byte size, by language, source and length."""
    dimensions = ["lang", "source", F.log1p("n_chars")]
    return shard_documents(
        read_documents(spark, folder), dimensions, shards=40
    ).placement.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 50-word passages and return per-document counts and a digest of the kept text."""
    normalised_text = F.trim(F.regexp_replace("kept_text", r"[\t-\r]\s*| \s+", " "))
    return remove_duplicate_passages(read_documents(spark, folder), window=50).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def suffix_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 50-byte strings and return per-document counts and a digest of the kept bytes."""
    return remove_duplicate_bytes(read_documents(spark, folder), length=50).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's component and link count at a 4-word shingle Jaccard index of 0.85."""
    return link_similar_documents(
        read_documents(spark, folder), shingle_words=4, threshold=0.85
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context length."""
    return count_tokens(
        read_documents(spark, folder), get_tokenizer_path(COUNTING_TOKENIZER)
    ).select(
        "doc_id",
        F.length(text_bytes()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return digests of each document's token ids and decoded text."""
    path = get_tokenizer_path(ENCODING_TOKENIZER)
    return encode_documents(read_documents(spark, folder), path, decode=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding a third of the documents out of training."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = read_documents(spark, folder).withColumn("held_out", held_out)
    model = train_language_model(docs.filter("not held_out"))
    return model.predict(docs).select("doc_id", "held_out", "lang_pred", "score")
