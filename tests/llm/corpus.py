"""Helpers for building small corpora for the text operator tests. All text is synthetic."""

import re
from random import Random

import pyarrow as pa

from viewmill.llm.columns import WORD_PATTERN

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "a\x0bb\x0cc d",
    "😀 ΟΔΟΣ İstanbul é 中文",
    "x" * 3000,
    "\x00 \x00",
]

# Column names that can collide with those the operators use internally.
CONFLICTING_COLUMNS = (
    "block",
    "rest",
    "spans",
    "score",
    "ids",
    "words",
    "n_words",
    "pool",
    "tile",
    "component_id",
    "a.b",
)


def split_words(text):
    return re.findall(WORD_PATTERN, text or "")


def prose(
    random: Random, size: int, stop_words=("the", "of", "and", "to", "in")
) -> str:
    def generate_word():
        if random.random() < 0.35:
            return random.choice(stop_words)
        syllables = random.choices(
            "th er on an re he in ed nd ha at en es or nt ti".split(),
            k=random.randint(2, 7),
        )
        return "".join(syllables) + random.choice([""] * 12 + [",", "."])

    return " ".join(generate_word() for _ in range(size))


def apply_random_edits(random: Random, text: str, n_edits: int) -> str:
    words = split_words(text)
    for _ in range(n_edits):
        words[random.randrange(len(words))] = f"edit{random.randrange(3)}"
    return " ".join(words)


def junk(random: Random, size: int) -> str:
    words = split_words(prose(random, size))
    return random.choice(
        ["!! ".join(words).upper(), "### ".join(words), " ".join([words[0]] * size)]
    )


def table(rows, lang="en") -> pa.Table:
    """Build an Arrow table of documents from (doc_id, text) pairs."""
    records = [
        {"doc_id": doc_id, "text": text, "lang": lang, "n_chars": len(text or "")}
        for doc_id, text in rows
    ]
    return pa.Table.from_pylist(records, SCHEMA)


def create_documents_df(spark, rows, lang="en"):
    """Build a documents DataFrame from (doc_id, text) pairs, with extra columns to expose name collisions."""
    docs = table(rows, lang)
    for name in CONFLICTING_COLUMNS:
        docs = docs.append_column(
            name, pa.array(["extra"] * docs.num_rows, pa.string())
        )
    return spark.createDataFrame(docs).repartition(2)


def with_edge_case_rows(texts):
    """Return (doc_id, text) pairs for `texts`, then edge-case texts, a duplicate row, a duplicate ID and a null ID."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (1, texts[2]), (None, texts[3])]


def reference_components(node_ids, edges):
    """Map each node ID to the smallest ID in its connected component."""
    components = {node: {node} for node in node_ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
