"""Small test corpora. All words and texts are synthetic."""

import random
import re
from itertools import combinations

import pyarrow as pa
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "en": "the an ing er st ou wh ly ed on".split(),
    "de": "sch ein ung tz ber keit ü ge ach pf".split(),
    "el": "κα το με σι λο να ρη πω θε δυ".split(),
}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1], k=n_words)
    return "".join(
        word + separator for word, separator in zip(words, separators)
    ).strip()


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, empty and long texts, and duplicate rows and ids."""
    rng = random.Random(0)
    duplicate_text = generate_text(rng, 90)
    other_text = generate_text(rng, 70)
    return [
        (1000, None, "en", "web"),
        (1001, "", "en", "web"),
        (1002, " \t\n\x0b\x0c\r ", None, "web"),
        (1003, "one", "en", None),
        (1004, duplicate_text, "en", "web"),
        (1004, duplicate_text, "en", "web"),
        (1004, other_text, "en", "books"),
        (1005, duplicate_text, None, None),
        (None, duplicate_text, "en", "web"),
        (None, generate_text(rng, 60), "en", "web"),
        (None, None, None, None),
        (-7, f"{other_text} naïve 😀 \x00 İß end", "en", "books"),
        (1006, generate_text(rng, 30_000), "en", "books"),
        (1007, "x" * 70_000, "en", "web"),
        (1008, "ha " * 3_000, "en", "web"),
        (1009, "ha " * 80, "en", "web"),
    ]


def make_rows_with_duplicates(seed: int = 1, count: int = 150) -> list[tuple]:
    """Return unique, duplicate and near-duplicate documents; about a third share one passage."""
    rng = random.Random(seed)
    passage, texts = generate_text(rng, 64), []
    for _ in range(count):
        draw = rng.random()
        if texts and draw < 0.3:
            texts.append(
                apply_random_edits(
                    rng, rng.choice(texts[:12]), rng.choice([0, 1, 1, 2, 5])
                )
            )
        elif draw < 0.65:
            prefix, suffix = (generate_text(rng, rng.randint(0, 60)) for _ in range(2))
            texts.append(f"{prefix}\n{passage} {suffix}")
        else:
            texts.append(
                generate_text(rng, rng.randint(1, 200), rng.choice(list(SYLLABLES)))
            )
    ids = rng.sample(range(count), count)
    return [
        (doc_id, text, "en", f"site{doc_id % 4}") for doc_id, text in zip(ids, texts)
    ]


def create_documents_df(spark, rows, n_partitions: int = 3):
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    records = [
        {
            "lang": "en",
            "source": "web",
            "n_chars": None if row[1] is None else len(row[1]),
        }
        | dict(zip(SCHEMA.names, row))
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA)).repartition(
        n_partitions
    )


def with_conflicting_columns(docs):
    """Add columns whose names collide with the operators' intermediate and output columns."""
    names = (
        "doc variant size shard slot cell key keys count rank target taken bucket start stop spans "
        "digest node root kept n_words n_bytes n_tokens n_removed kept_text component_id score"
    )
    return docs.withColumns(
        {name: F.lit("clash") for name in [*names.split(), "with.dot"]}
    )


def collect_sorted_tuples(df, *columns) -> list[tuple]:
    return sort_rows(tuple(row) for row in df.select(*columns).collect())


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)


def id_order(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


def brute_force_components(count: int, is_linked) -> list[tuple[int, set[int]]]:
    """Return each node's degree and connected component by comparing all pairs."""
    degrees, components = [0] * count, [{node} for node in range(count)]
    for i, j in combinations(range(count), 2):
        if is_linked(i, j):
            degrees[i] += 1
            degrees[j] += 1
            if j not in components[i]:
                merged = components[i] | components[j]
                components = [
                    merged if node in merged else component
                    for node, component in enumerate(components)
                ]
    return list(zip(degrees, components))
