"""Detection of hot keys that would skew a shuffle."""

from collections.abc import Callable

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.documents import text_bytes
from tillcast.llm.tasks import map_chunks
from tillcast.llm.texts import Texts

MAX_HOT_KEYS = 1 << 20
_MIN_SAMPLE_OCCURRENCES = 16


def estimate_hot_keys(
    docs: DataFrame, extract_keys: Callable[[Texts], np.ndarray], min_count: int
) -> Broadcast:
    """Broadcast the sorted 64-bit keys that occur about ``min_count`` times or more (8 MB at most).

    Like range partition bounds, hot keys are estimated from a sample and only affect how records
    are partitioned. Any set of hot keys gives the same results.
    """
    fraction = min(1.0, _MIN_SAMPLE_OCCURRENCES / min_count)

    def count_keys(chunks):
        for chunk in chunks:
            keys, counts = np.unique(
                extract_keys(Texts.of(chunk["text"])), return_counts=True
            )
            yield {"key": keys.view(np.int64), "count": counts}

    sample = docs.select(text_bytes().alias("text")).sample(fraction, seed=0)
    hot_key_counts = (
        map_chunks(sample, count_keys, "key long, count long")
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") >= fraction * min_count)
        .orderBy(F.desc("count"), "key")
        .limit(MAX_HOT_KEYS)
        .toArrow()
    )
    keys = np.sort(hot_key_counts["key"].to_numpy().view(np.uint64))
    return docs.sparkSession.sparkContext.broadcast(keys)
