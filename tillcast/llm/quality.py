"""Quality filtering: two fixed rules, then multivariate outlier detection per language and source.

Each text is represented by a few features, transformed to be closer to normally distributed. The
minimum covariance determinant estimator models typical texts for each language and source, and
tolerates up to 50% outliers. A text is rejected if its Mahalanobis distance exceeds a threshold.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.execution import broadcast_if_small
from tillcast.llm import arrays
from tillcast.llm.characters import CharClass, kinds
from tillcast.llm.covariance import (
    chi_square_quantile,
    fit_robust_covariance,
    squared_mahalanobis_distance,
)
from tillcast.llm.documents import ROW_KEY, row_key, unique_column_name, valid_text
from tillcast.llm.tasks import Columns, add_columns
from tillcast.llm.texts import Texts
from tillcast.llm.workspace import Workspace, keep

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 8
_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper",
    "n_digits",
    "n_punctuation",
    "n_stutters",
)
# Maps each feature expression to its minimum scale. Most texts have no symbols or repeats, so
# without a floor a single occurrence would produce an infinite distance.
STATISTICS = {
    "ln(word_chars / n_words)": 0.08,
    "sqrt(n_symbols / word_chars)": 0.04,
    "sqrt(n_upper / word_chars)": 0.06,
    "sqrt(n_digits / word_chars)": 0.06,
    "sqrt(n_punctuation / word_chars)": 0.04,
    "sqrt(n_stutters / n_words)": 0.06,
    "sqrt(n_dup_lines / n_lines)": 0.12,
    "sqrt(n_repeat_words / n_words)": 0.15,
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the fixed rules and the outlier test.

    ``false_alarm`` is the false positive rate under a normal distribution. A (language, source)
    group with fewer than ``min_texts`` distinct texts passing the fixed rules falls back to its
    language, then to the whole corpus, and finally to the fixed rules alone. Features of short
    texts are noisier, so squared distances are down-weighted, by half at ``noisy_words`` words.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    false_alarm: float = 1e-6
    min_texts: int = 100
    noisy_words: int = 20


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, counts, ``base_failed``, squared ``distance`` and ``kept``.

    Words are delimited by ASCII whitespace. ``word_chars`` counts their code points,
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words``
    counts words covered by 8-grams that occur more than once in the text. Texts that are null,
    empty, too short or too repetitive are flagged as ``base_failed``, have a null distance and are
    rejected.

    A null language or source forms its own group. Duplicate rows get the same result, and duplicate
    texts count once when fitting the models. A distance equal to the threshold passes.
    """
    return _compute_quality_results(docs, rules).drop(*ROW_KEY)


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, preserving all input columns."""
    join_key = unique_column_name()
    rejected = _compute_quality_results(docs, rules).filter("not kept")
    rejected_keys = rejected.select(
        F.struct(*ROW_KEY, "lang", "source").alias(join_key)
    )
    return (
        docs.withColumn(join_key, F.struct(*row_key(), "lang", "source"))
        .join(
            broadcast_if_small(rejected_keys, rejected.count()), join_key, "left_anti"
        )
        .drop(join_key)
    )


def _compute_quality_results(docs: DataFrame, rules: QualityRules) -> DataFrame:
    base_failed = F.expr(
        f"n_words < {max(rules.min_words, 1)} "
        f"or 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    )
    features = F.array(*map(F.expr, STATISTICS))
    with Workspace(docs.sparkSession) as workspace:
        doc_stats = add_columns(
            docs.select("doc_id", "text", "lang", "source", *row_key()),
            {"text": valid_text()},
            _count,
            ", ".join(f"{name} long" for name in _COUNT_COLUMNS),
        )
        doc_stats = workspace.stage(
            doc_stats.drop("text").withColumn("base_failed", base_failed)
        )
        valid_docs = workspace.stage(
            doc_stats.filter("not base_failed")
            .select(
                _candidate_groups().alias("groups"), "variant", features.alias("point")
            )
            .distinct()
        )
        peer_groups = workspace.stage(_select_peer_groups(valid_docs, rules.min_texts))
        training_points = (
            valid_docs.select(F.explode("groups").alias("group"), "variant", "point")
            .distinct()
            .join(peer_groups, "group", "left_semi")
        )
        models = fit_robust_covariance(
            workspace.stage(training_points), list(STATISTICS.values()), workspace
        )

        length_weight = F.expr(f"n_words / (n_words + {rules.noisy_words})")
        distance = length_weight * squared_mahalanobis_distance(
            features, F.col("centre"), F.col("whitening")
        )
        threshold = chi_square_quantile(1 - rules.false_alarm, len(STATISTICS))
        return keep(
            doc_stats.withColumn("own", _candidate_groups()[0])
            .join(peer_groups.join(models, "group"), "own", "left")
            .select(
                *doc_stats.columns,
                F.when(~F.col("base_failed"), distance).alias("distance"),
            )
            .withColumn(
                "kept",
                F.expr(f"not base_failed and coalesce(distance, 0) <= {threshold}"),
            )
        )


def _candidate_groups() -> Column:
    """Return a row's group keys, ordered from the most specific to the whole corpus."""
    options = {"ignoreNullFields": "false"}
    group_keys = (
        F.to_json(F.struct(*columns), options)
        for columns in (["lang", "source"], ["lang"])
    )
    return F.array(*group_keys, F.lit("{}"))


def _select_peer_groups(valid_docs: DataFrame, min_texts: int) -> DataFrame:
    """Map each (language, source) key, ``own``, to its most specific ``group`` with enough texts."""
    eligible_groups = (
        valid_docs.select(F.explode("groups").alias("group"), "variant")
        .groupBy("group")
        .agg(F.count_distinct("variant").alias("texts"))
        .filter(F.col("texts") >= min_texts)
    )
    return (
        valid_docs.select("groups")
        .distinct()
        .select(
            F.col("groups")[0].alias("own"),
            F.posexplode("groups").alias("width", "group"),
        )
        .join(eligible_groups, "group")
        .groupBy("own")
        .agg(F.min_by("group", "width").alias("group"))
    )


def _count(chunk: pa.RecordBatch) -> Columns:
    texts = Texts.of(chunk["text"])
    words = texts.words()
    n_words = np.diff(words.offsets)
    # Salt the hashes per text so that they only match within the same text.
    salts = arrays.mix64(np.arange(len(texts)))
    word_hashes = arrays.mix64(
        texts.hashes(words.starts, words.stops) ^ salts.repeat(n_words)
    )
    starts, _ = arrays.window_starts(words.offsets, REPEAT_WORDS)
    window_hashes = arrays.ngram_hashes(word_hashes, REPEAT_WORDS)[starts]
    ordered = np.sort(window_hashes)
    starts = starts[
        arrays.isin_sorted(
            window_hashes, np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        )
    ]
    repeat_mask = arrays.covered(starts, starts + REPEAT_WORDS, len(word_hashes))
    repeats_previous_word = np.zeros(len(word_hashes), bool)
    repeats_previous_word[1:] = word_hashes[1:] == word_hashes[:-1]

    lines = texts.runs(texts.data != ord("\n"))
    has_words = words.starts.searchsorted(lines.starts) < words.starts.searchsorted(
        lines.stops
    )
    line_rows = arrays.lengths_to_run_ids(np.diff(lines.offsets))[has_words]
    line_hashes = (
        texts.hashes(lines.starts[has_words], lines.stops[has_words]) ^ salts[line_rows]
    )
    n_lines = np.bincount(line_rows, minlength=len(texts))
    distinct_line_rows = line_rows[np.unique(line_hashes, return_index=True)[1]]

    code_points, offsets = texts.code_points()
    char_classes = kinds()[code_points]
    n_spaces = arrays.segment_sums(texts.is_space(), texts.offsets)
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    n_symbols = arrays.segment_sums(is_symbol[texts.data], texts.offsets)
    return {
        "n_words": n_words,
        "word_chars": np.diff(offsets) - n_spaces,
        "n_symbols": n_symbols,
        "n_dup_lines": n_lines - np.bincount(distinct_line_rows, minlength=len(texts)),
        "n_repeat_words": arrays.segment_sums(repeat_mask, words.offsets),
        "n_lines": n_lines,
        "n_upper": arrays.segment_sums(
            char_classes == np.uint8(CharClass.UPPER), offsets
        ),
        "n_digits": arrays.segment_sums(
            char_classes == np.uint8(CharClass.NUMBER), offsets
        ),
        "n_punctuation": arrays.segment_sums(
            char_classes == np.uint8(CharClass.OTHER), offsets
        )
        - n_spaces
        - n_symbols,
        "n_stutters": arrays.segment_sums(repeats_previous_word, words.offsets),
    }
