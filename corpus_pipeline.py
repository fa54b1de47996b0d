"""Pipeline that converts raw documents into a tokenised training mix.

Each stage consumes the previous stage's output, and all but the last preserve the input schema.
Stage outputs are written to the shared checkpoint directory, so losing an executor recomputes at
most one stage's tasks. The first stage drops null and blank texts, but every stage accepts them,
along with null ids, duplicate rows, extra columns and empty input.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.bpe import encode_documents
from tillcast.llm.jaccard_join import drop_near_duplicates
from tillcast.llm.quality import drop_low_quality
from tillcast.llm.queries import (
    ENCODING_TOKENIZER,
    build_production_mix,
    read_documents,
)
from tillcast.llm.substring_dedup import remove_duplicate_passages
from tillcast.llm.vocabulary import get_tokenizer_path
from tillcast.llm.workspace import Workspace, keep
from tillcast.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers within their group."""
    return drop_low_quality(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (5-word shingles, Jaccard >= 0.8)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word sequences found in an earlier document, and drop documents this empties."""
    nested_df = docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("row")
    )
    deduped_df = remove_duplicate_passages(nested_df, window=50).filter(
        "n_removed = 0 or n_removed < n_words"
    )
    has_removals = F.col("n_removed") > 0
    updated_columns = {
        "text": F.when(has_removals, F.col("kept_text")).otherwise(F.col("text")),
        "n_chars": F.when(has_removals, F.length("kept_text")).otherwise(
            F.col("row")["n_chars"]
        ),
    }
    return deduped_df.select(
        *(
            updated_columns.get(name, F.col("row")[name]).alias(name)
            for name in docs.columns
        )
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the production source mix, emitting each zero, one or two times."""
    return build_production_mix(docs).apply(docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``n_tokens`` and ``token_ids`` (little-endian 32-bit integers).

    ``decoded_sha256`` is the digest of the decoded text, which a data loader can use to verify
    that it read the tokens correctly.
    """
    encoded_df = encode_documents(
        docs, get_tokenizer_path(ENCODING_TOKENIZER), decode=True
    )
    return encoded_df.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop(
        "text", "decoded"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", keep_one_of_similar),
    ("substring_dedup", cut_repeated_passages),
    ("source_mix", mix),
    ("bpe_round_trip", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents table in ``sf_dir``."""
    *intermediate_stages, (_, final_stage) = STAGES
    with Workspace(spark) as workspace:
        docs, staged_df = read_documents(spark, sf_dir), None
        for _, stage in intermediate_stages:
            docs = staged_df = workspace.stage(
                stage(spark, docs, sf_dir), replacing=staged_df
            )
        return keep(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = ArgumentParser(
        description="Turn raw documents into a tokenised training mix."
    )
    parser.add_argument("inputs", help="folder or URI that holds documents.parquet")
    parser.add_argument("output", help="new folder or URI for the result")
    args = parser.parse_args()
    run(build_session(), args.inputs).write.parquet(args.output)


if __name__ == "__main__":
    main()
