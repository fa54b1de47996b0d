"""Find cliques in clusters of near duplicates without pairwise comparisons.

If two texts contain ``h1`` and ``h2`` of a centroid's ``c`` tokens, they share at least
``h1 + h2 - c`` tokens. At a Jaccard threshold ``t``, two texts are therefore linked if each
satisfies ``(2 * h - c) * (1 + t) >= 2 * t * size``. All texts that pass this test for the same
centroid form a clique.

The bound holds for any centroid. A good one, such as a cluster's majority tokens, only increases
the number of texts that pass.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.execution import enable_skew_join
from tillcast.llm import arrays
from tillcast.llm.tasks import Columns, add_columns, map_chunks
from tillcast.llm.texts import pack, unpack
from tillcast.llm.workspace import Workspace

# How many of a text's smallest token hashes vote for its centroid. They act as a random sample.
_VOTING_TOKENS = 5


def find_cliques(
    token_sets: DataFrame,
    clusters: DataFrame,
    threshold: Fraction,
    workspace: Workspace,
) -> DataFrame:
    """Return each clique member's ``node``, ``clique`` id and number of ``links`` in the clique.

    The clique id is its smallest node. ``token_sets`` has each text's ``node``, ``copies``,
    ``n_shingles``, sorted and packed ``keys``, and minimum key ``least``. ``clusters`` lists the
    ``least`` tokens shared by many texts, with the count in ``texts``.
    """
    majority_tokens = workspace.stage(_find_majority_tokens(token_sets, clusters))
    centroids = majority_tokens.groupBy("least").agg(F.listagg("token").alias("centre"))
    candidates = (
        token_sets.select("node", "copies", "n_shingles", "keys")
        .join(_assign_nearest_clusters(token_sets, majority_tokens), "node")
        .join(enable_skew_join(centroids), "least")
    )
    inputs = {name: F.col(name) for name in ("keys", "centre")}
    scaled_min_overlap = F.expr("2 * held - length(centre) div 8") * (
        threshold.denominator + threshold.numerator
    )
    members = workspace.stage(
        add_columns(candidates, inputs, _count_shared_tokens, "held long")
        .filter(scaled_min_overlap >= 2 * threshold.numerator * F.col("n_shingles"))
        .select("node", "copies", "least"),
        replacing=majority_tokens,
    )
    clique_stats = members.groupBy("least").agg(
        F.min("node").alias("clique"), F.sum("copies").alias("rows")
    )
    return workspace.stage(
        members.join(enable_skew_join(clique_stats), "least").selectExpr(
            "node", "clique", "rows - copies as links"
        ),
        replacing=members,
    )


def _find_majority_tokens(token_sets: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the tokens that occur in more than half of each cluster's texts.

    A cluster has at most twice as many majority tokens as its average text has tokens.
    """

    def count_tokens(chunks) -> Iterator[Columns]:
        for chunk in chunks:
            tokens, offsets = unpack(chunk["keys"], np.uint64)
            min_tokens = tokens[offsets[:-1]].repeat(np.diff(offsets))
            order = np.lexsort((tokens, min_tokens))
            run_offsets = arrays.find_run_offsets(min_tokens[order], tokens[order])
            first_indices = order[run_offsets[:-1]]
            unit_offsets = np.arange(len(run_offsets))
            yield {
                "least": pack(min_tokens[first_indices], unit_offsets),
                "token": pack(tokens[first_indices], unit_offsets),
                "votes": np.diff(run_offsets),
            }

    member_keys = token_sets.join(
        enable_skew_join(clusters), "least", "left_semi"
    ).select("keys")
    return (
        map_chunks(member_keys, count_tokens, "least binary, token binary, votes long")
        .groupBy("least", "token")
        .agg(F.sum("votes").alias("votes"))
        .join(enable_skew_join(clusters), "least")
        .filter("2 * votes > texts")
        .select("least", "texts", "token")
    )


def _assign_nearest_clusters(
    token_sets: DataFrame, majority_tokens: DataFrame
) -> DataFrame:
    """Assign each node to the cluster that gets the most votes from its sampled tokens.

    Each token votes for the largest cluster in which it is a majority token, so related clusters
    are merged.
    """
    largest_clusters = majority_tokens.groupBy("token").agg(
        F.max(F.struct("texts", "least"))["least"].alias("least")
    )
    sampled_tokens = F.array(
        *(F.substring("keys", 8 * i + 1, 8) for i in range(_VOTING_TOKENS))
    )
    return (
        token_sets.select("node", F.explode(sampled_tokens).alias("token"))
        .join(enable_skew_join(largest_clusters), "token")
        .groupBy("node")
        .agg(F.unhex(F.mode(F.hex("least"), deterministic=True)).alias("least"))
    )


def _count_shared_tokens(chunk: pa.RecordBatch) -> Columns:
    keys, centroids = (
        (np.frombuffer(value.as_buffer(), np.uint64) for value in chunk[name])
        for name in ("keys", "centre")
    )
    return {
        "held": [
            len(np.intersect1d(*pair, assume_unique=True))
            for pair in zip(keys, centroids)
        ]
    }
