"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

The matrix (Li, Yu and Koudas, 2021) records which tokens (here, shingles) occur in each group of
similar texts. A text's overlap with a group's token union is an upper bound on its overlap with any
member, so most groups can be pruned without comparing their members.

1. Collapse identical texts into one duplicate class. Drop shingles that occur in only one text, as
   they cannot contribute to an overlap, then drop texts with too few shared shingles.
2. Group texts by their minimum shingle hash, splitting large groups to bound their size.
3. When near-duplicates overflow a group, move those that provably form a clique into separate
   groups. Their links are counted directly, so groups in the same clique are never compared.
4. Apply prefix filtering: similar texts must share one of their rarest shingles. Joining on those
   matrix columns yields the candidate group pairs and implicitly prunes all other pairs.
5. Check each query text's upper bound against the other group's token union. For those that pass,
   compute the exact overlaps with a matrix product.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.execution import force_shuffle_join, enable_skew_join
from tillcast.llm import arrays
from tillcast.llm.cliques import find_cliques
from tillcast.llm.components import (
    LINK_COUNTS_SCHEMA,
    LinkAccumulator,
    label_duplicate_classes,
)
from tillcast.llm.documents import (
    ROW_KEY,
    row_key,
    text_bytes,
    text_digest,
    unique_column_name,
)
from tillcast.llm.sharing import find_shared_keys
from tillcast.llm.tasks import (
    Columns,
    add_columns,
    compute_bucket_count,
    concat_outputs,
    map_chunks,
    map_groups,
)
from tillcast.llm.texts import Texts, unpack
from tillcast.llm.workspace import Workspace, keep

_SHINGLES_PER_GROUP = 1 << 17
_SHINGLES_PER_TASK = 1 << 20
_COLUMNS_PER_PRODUCT = 2048
# Serialized group fields: the members, their token union, and each member's tokens as indices into
# that union (``places``), with ``lengths`` giving the number of indices per member.
_GROUP_DTYPES = {
    "nodes": np.int64,
    "copies": np.int64,
    "sizes": np.int64,
    "tokens": np.uint64,
    "lengths": np.int64,
    "places": np.int32,
}


def link_similar_documents(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    group_size: int = 1024,
    hot_count: int = 4096,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Texts are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. Shingles are compared by 64-bit fingerprint. The
    threshold check uses integer arithmetic, so pairs exactly at the threshold are linked.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``n_links`` (the number of other
    rows linked to it) and ``component_id`` (the minimum id in its connected component). Null texts
    and texts without words have no links. Duplicate rows link to each other, but sharing an id is
    not enough. A component with only null ids has a null id. ``group_size`` and ``hot_count`` only
    tune execution and do not affect the result.
    """
    labelled = _label_components(docs, shingle_words, threshold, group_size, hot_count)
    component_id = F.col("leader.doc_id").alias("component_id")
    return labelled.select("doc_id", "n_shingles", component_id, "n_links")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    group_size: int = 1024,
    hot_count: int = 4096,
) -> DataFrame:
    """Keep one row with the minimum id from each component of :func:`link_similar_documents`.

    Rows with the same id and text are deduplicated even if they contain no words.
    """
    join_keys = [unique_column_name() for _ in ROW_KEY]
    representatives = (
        _label_components(docs, shingle_words, threshold, group_size, hot_count)
        .filter("doc = leader.doc and variant = leader.variant")
        .select(*ROW_KEY)
        .toDF(*join_keys)
    )
    keyed_docs = docs.withColumns(dict(zip(join_keys, row_key())))
    return (
        keyed_docs.join(force_shuffle_join(representatives), join_keys, "left_semi")
        .dropDuplicates(join_keys)
        .drop(*join_keys)
    )


def _label_components(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    group_size: int,
    hot_count: int,
) -> DataFrame:
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs a word, and the threshold must be above 0 and at most 1"
        )
    min_jaccard = Fraction(threshold).limit_denominator(10**6)
    with Workspace(docs.sparkSession) as workspace:
        docs_with_counts = add_columns(
            docs.select("doc_id", "text", *row_key(), text_digest()),
            {"text": text_bytes()},
            lambda chunk: {
                "n_shingles": _hash_shingles(Texts.of(chunk["text"]), shingle_words)[1]
            },
            "n_shingles long",
        )
        members = workspace.stage(docs_with_counts.drop("text"))
        row_identity = F.struct(*ROW_KEY, "doc_id")
        classes = workspace.stage(
            members.filter("n_shingles > 0")
            .groupBy("digest", "n_shingles")
            .agg(F.count("*").alias("copies"), F.min(row_identity).alias("first"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        total_shingles = members.agg(F.sum("n_shingles")).first()[0] or 0
        shared_shingles = workspace.stage(
            find_shared_keys(
                docs,
                lambda texts: _hash_shingles(texts, shingle_words),
                total_shingles,
                hot_count,
            )
        )
        candidates = workspace.stage(
            _filter_candidates(shared_shingles, classes, min_jaccard),
            replacing=shared_shingles,
        )
        oversized_buckets = workspace.stage(
            _find_oversized_buckets(candidates, "least", group_size)
        )
        cliques = find_cliques(candidates, oversized_buckets, min_jaccard, workspace)
        groups = workspace.stage(
            _form_groups(candidates, cliques, min_jaccard, group_size),
            replacing=candidates,
        )
        clique_links = cliques.withColumnRenamed("clique", "root")
        labels = label_duplicate_classes(
            classes,
            _link_group_pairs(groups, min_jaccard).unionByName(clique_links),
            workspace,
        )
        return keep(
            members.join(labels, "digest", "left").withColumns(
                {
                    "leader": F.coalesce("leader", row_identity),
                    "n_links": F.coalesce("n_links", F.lit(0)),
                }
            )
        )


def _hash_shingles(texts: Texts, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle fingerprints and the count per text."""
    is_upper = texts.data - np.uint8(ord("A")) < 26
    texts = Texts(texts.data | is_upper.view(np.uint8) << 5, texts.offsets)
    words = texts.words()
    word_hashes = texts.hashes(words.starts, words.stops)
    n_words = np.diff(words.offsets)
    shingles = arrays.ngram_hashes(word_hashes, shingle_words)
    for short_length in np.unique(
        n_words[(0 < n_words) & (n_words < shingle_words)]
    ).tolist():
        starts = words.offsets[:-1][n_words == short_length]
        short_text_hashes = word_hashes[
            (starts[:, None] + np.arange(short_length)).ravel()
        ]
        shingles[starts] = arrays.ngram_hashes(short_text_hashes, short_length)[
            ::short_length
        ]
    counts = np.maximum(n_words - shingle_words + 1, n_words > 0)
    return arrays.distinct_in_runs(
        shingles[arrays.concat_ranges(words.offsets[:-1], counts)], counts
    )


def _filter_candidates(
    shared_shingles: DataFrame, classes: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Keep classes with enough shared shingles to reach the threshold, adding the minimum hash."""
    return (
        shared_shingles.join(classes, "digest")
        .withColumns(
            {
                "n_shared": F.expr("length(keys) div 8"),
                "least": F.substring("keys", 1, 8),
            }
        )
        .filter(
            F.col("n_shared") * min_jaccard.denominator
            >= F.col("n_shingles") * min_jaccard.numerator
        )
        .drop("digest", "first")
    )


def _find_oversized_buckets(
    candidates: DataFrame, key: str, group_size: int
) -> DataFrame:
    """Return ``key`` values that overflow one group, with their ``texts`` and ``parts`` counts."""
    load_factor = F.greatest(
        F.count("*") / group_size, F.sum("n_shared") / _SHINGLES_PER_GROUP
    )
    bucket_sizes = candidates.groupBy(key).agg(
        F.count("*").alias("texts"), F.ceil(load_factor).alias("parts")
    )
    return bucket_sizes.filter("parts > 1")


def _form_groups(
    candidates: DataFrame, cliques: DataFrame, min_jaccard: Fraction, group_size: int
) -> DataFrame:
    """Split the candidates into groups and return one row per group.

    Each row has an ``id``, a nullable ``clique``, the members' prefix tokens (``rare``) and the
    ``_GROUP_DTYPES`` fields.
    """
    total_shared = candidates.agg(F.sum("n_shared")).first()[0] or 0
    n_buckets = compute_bucket_count(
        candidates.sparkSession, total_shared, _SHINGLES_PER_TASK
    )
    grouping_key = F.nvl2("clique", F.xxhash64("clique"), F.xxhash64("least"))
    candidates = candidates.join(cliques.drop("links"), "node", "left").withColumn(
        "family", grouping_key
    )
    labelled = (
        candidates.join(
            enable_skew_join(_find_oversized_buckets(candidates, "family", group_size)),
            "family",
            "left",
        )
        .withColumn("label", F.xxhash64("family", F.pmod(F.xxhash64("node"), "parts")))
        .withColumn("bucket", F.pmod("label", F.lit(n_buckets)))
    )

    def build_groups(table: pa.Table) -> Iterator[Columns]:
        table = table.sort_by("label").combine_chunks()
        group_ranges = pairwise(arrays.find_run_offsets(table["label"].to_numpy()))
        groups = [
            _build_group(table[start:stop], min_jaccard) for start, stop in group_ranges
        ]
        yield {name: [group[name] for group in groups] for name in groups[0]}

    packed_schema = ", ".join(f"{name} binary" for name in _GROUP_DTYPES)
    schema = f"id long, clique long, rare array<long>, {packed_schema}"
    return map_groups(labelled, ["bucket"], build_groups, schema, n_buckets)


def _build_group(members: pa.Table, min_jaccard: Fraction) -> dict:
    keys, offsets = unpack(members["keys"], np.uint64)
    doc_freqs, _ = unpack(members["holders"], np.uint32)
    nodes, copies, sizes = (
        members[name].to_numpy() for name in ("node", "copies", "n_shingles")
    )
    lengths = np.diff(offsets)
    # Prefix filter: a match must share ``min_overlap`` of a text's tokens, so it must contain at
    # least one of the ``lengths - min_overlap + 1`` rarest.
    min_overlap = -(-sizes * min_jaccard.numerator // min_jaccard.denominator)
    keys_by_freq = keys[np.lexsort((doc_freqs, arrays.lengths_to_run_ids(lengths)))]
    prefix_tokens = np.unique(
        keys_by_freq[arrays.concat_ranges(offsets[:-1], lengths - min_overlap + 1)]
    )
    tokens, token_indices = np.unique(keys, return_inverse=True)
    fields = zip(
        _GROUP_DTYPES.items(), (nodes, copies, sizes, tokens, lengths, token_indices)
    )
    packed = {name: values.astype(dtype).tobytes() for (name, dtype), values in fields}
    clique = members["clique"][0].as_py()
    return {
        "id": nodes.min(),
        "clique": clique,
        "rare": prefix_tokens.view(np.int64),
        **packed,
    }


def _candidate_groups(groups: DataFrame) -> DataFrame:
    """Return group pairs (``low``, ``high``) that share a prefix token, except within a clique.

    The first join treats each clique as a single unit, so intra-clique pairs are never generated.
    Cliques sort last, which avoids shuffling their large groups once per candidate pair.
    """
    side = F.coalesce("clique", F.bitwise_not("id")).alias("side")
    postings = groups.select("id", side, F.explode("rare").alias("token"))
    return (
        force_shuffle_join(postings.toDF("low", "own_side", "token"))
        .join(force_shuffle_join(postings.drop("id").distinct()), "token")
        .filter("own_side < side")
        .join(
            force_shuffle_join(postings.withColumnRenamed("id", "high")),
            ["side", "token"],
        )
        .select("low", "high")
        .distinct()
        .union(groups.filter("clique is null and length(nodes) > 8").select("id", "id"))
    )


def _link_group_pairs(groups: DataFrame, min_jaccard: Fraction) -> DataFrame:
    pairs = _candidate_groups(groups)
    for side in ("low", "high"):
        packed_groups = groups.select(
            F.col("id").alias(side), F.struct(*_GROUP_DTYPES).alias(f"{side}_group")
        )
        pairs = pairs.join(force_shuffle_join(packed_groups), side)

    def link_pairs(chunks) -> Iterator[Columns]:
        for chunk in chunks:
            sides = (
                map(_Group, chunk[name].to_pylist())
                for name in ("low_group", "high_group")
            )
            yield from concat_outputs(
                _count_links(*pair, min_jaccard) for pair in zip(*sides)
            )

    return map_chunks(
        pairs.select("low_group", "high_group"), link_pairs, LINK_COUNTS_SCHEMA
    )


class _Group:
    def __init__(self, packed: dict):
        self.nodes, self.copies, self.sizes, self.tokens, self.lengths, self.places = (
            np.frombuffer(packed[name], dtype) for name, dtype in _GROUP_DTYPES.items()
        )

    def against(
        self, common_indices: np.ndarray, min_jaccard: Fraction
    ) -> tuple[np.ndarray, ...]:
        """Find the members with enough common tokens to reach the threshold.

        Returns their indices, then the row and column coordinates of their nonzero entries in the
        matrix of qualifying members by common tokens.
        """
        columns = np.full(len(self.tokens), -1)
        columns[common_indices] = np.arange(len(common_indices))
        columns = columns[self.places]
        upper_bounds = arrays.segment_sums(
            columns >= 0, arrays.lengths_to_offsets(self.lengths)
        )
        is_candidate = (
            upper_bounds * min_jaccard.denominator >= self.sizes * min_jaccard.numerator
        )
        entry_mask = (columns >= 0) & np.repeat(is_candidate, self.lengths)
        return (
            np.flatnonzero(is_candidate),
            arrays.lengths_to_run_ids(upper_bounds[is_candidate]),
            columns[entry_mask],
        )


def _count_links(left: _Group, right: _Group, min_jaccard: Fraction) -> Columns:
    """Count links between two groups, or within a group if it is passed as both arguments."""
    is_self_join = left.nodes[0] == right.nodes[0]
    accumulator = LinkAccumulator(
        np.append(left.nodes, right.nodes), np.append(left.copies, right.copies)
    )
    common_tokens, left_indices, right_indices = np.intersect1d(
        left.tokens, right.tokens, True, return_indices=True
    )
    queries, *query_coords = left.against(left_indices, min_jaccard)
    if len(queries):
        members, *member_coords = right.against(right_indices, min_jaccard)
        overlaps = np.zeros((len(queries), len(members)), np.int64)
        for start in range(0, len(common_tokens), _COLUMNS_PER_PRODUCT):
            column_range = range(
                start, min(start + _COLUMNS_PER_PRODUCT, len(common_tokens))
            )
            query_matrix = _to_dense_matrix(queries, *query_coords, column_range)
            member_matrix = _to_dense_matrix(members, *member_coords, column_range)
            overlaps += (query_matrix @ member_matrix.T).astype(np.int64)
        union_sizes = left.sizes[queries, None] + right.sizes[members] - overlaps
        is_linked = (
            overlaps * min_jaccard.denominator >= union_sizes * min_jaccard.numerator
        )
        rows, columns = np.nonzero(np.triu(is_linked, 1) if is_self_join else is_linked)
        accumulator.add(
            queries[rows], members[columns] + (0 if is_self_join else len(left.nodes))
        )
    return accumulator.rows()


def _to_dense_matrix(
    members: np.ndarray, rows: np.ndarray, columns: np.ndarray, column_range: range
) -> np.ndarray:
    matrix = np.zeros((len(members), len(column_range)), np.float32)
    in_range = (column_range.start <= columns) & (columns < column_range.stop)
    matrix[rows[in_range], columns[in_range] - column_range.start] = 1
    return matrix
