"""Small test corpora built from a synthetic vocabulary."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import product
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.samples import make_df

SYLLABLES = "ba ke li mo nu ra sé ti vo zü gan pel".split()
VOCABULARY = [
    "".join(parts) for size in (1, 2, 3) for parts in product(SYLLABLES, repeat=size)
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    row words kept score component_id start end kind spans matches label runs lines node pool
    count gram position original removed_lines ids group
""".split()


def prose(seed: object, words: int = 60) -> str:
    return " ".join(Random(str(seed)).choices(VOCABULARY, k=words))


def replace_words(text: str, seed: object, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng, words = Random(str(seed)), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.choice(VOCABULARY)}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "tie tie",
    "tie tie",
    "😀 ＡＢ İ",
    prose("long", 60_000),
]


def make_corpus(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Build a corpus with ids starting at 0, plus duplicates, a null id and conflicting columns."""
    rows = list(enumerate(texts))
    if rows:
        rows += [rows[0], (len(texts) - 1, None), (None, "a row without an id")]
    docs = make_df(spark, "doc_id long, text string", Random(0).sample(rows, len(rows)))
    return docs.withColumns(
        {name: F.lit(None).cast("int") for name in CONFLICTING_COLUMNS}
    ).coalesce(2)


def index_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    """Collect the rows into a dict keyed by id, asserting that the ids are unique."""
    rows = df.toArrow().to_pylist()
    rows_by_id = {row.pop(key): row for row in rows}
    assert len(rows_by_id) == len(rows)
    return dict(sorted(rows_by_id.items()))


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> Mapping[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
