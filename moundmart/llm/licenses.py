"""Finding license notices: MinHash bands retrieve templates, exact containment verifies them.

Templates are classed by length, and each class reads a text through its own overlapping windows,
a power of two wide and a quarter of that apart. Any copy of a template then lies within one
window and fills a third of it or more. A window keeps only the shingles that its class knows,
which leaves containment as it is and nearly all windows empty.

A window that contains 80% of a template therefore has a Jaccard similarity of at least 1/4 with
it (less only if the template repeats itself). Even then, 128 bands of two rows collide with
probability 1 - (1 - 1/16)^128 > 0.9997.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundmart.llm.corpus import (
    prepare_corpus,
    to_valid_text,
    explode_word_ngrams,
    words,
)
from moundmart.llm.license_templates import build_default_templates
from moundmart.operators.joins import skew_join
from moundmart.operators.sizes import broadcast_if_small, materialize_for_join
from moundmart.sources.folders import materialize

SHINGLE_WORDS = 3
MIN_CONTAINMENT = 0.8
NUM_BANDS = 128
ROWS_PER_BAND = 2
WINDOW_OVERLAP = 4
# A copy may be so many times as long as its template, through inserted words.
WINDOW_WIDTH_FACTOR = 1.1


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame | None = None,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Each `doc_id` with its `matches`: `license`, `containment`, `first_word` and `end_word`.

    `templates` has `license` and `text`; those shorter than a shingle match nothing. Case and
    punctuation are ignored. A license is listed once, by its best and then earliest match, and not
    if a better match of another license covers those words. An empty or null text has no matches.
    A repeated id gives one row, a null id none. Only built-in functions run.
    """
    docs = prepare_corpus(docs)
    given = (
        build_default_templates(docs.sparkSession) if templates is None else templates
    )
    known = materialize(_shingle_templates(given))
    windows = materialize(_find_candidate_windows(docs, known, min_containment))
    verified = _compute_containment(
        windows.select("content", "width", "shingles").distinct(), known
    )
    verified = materialize_for_join(
        verified.filter(F.col("containment") >= min_containment)
    )
    match = F.struct("license", "containment", "first_word", "end_word")
    rank = F.struct(-F.col("containment"), "first_word", -F.col("end_word"))
    found = skew_join(windows, verified, ["content"]).groupBy("doc_id", "license")
    best = found.agg(F.min_by(match, rank).alias("match"))
    listed = best.groupBy("doc_id").agg(
        F.array_sort(F.collect_list("match")).alias("matches")
    )
    rows = docs.select("doc_id").join(listed, "doc_id", "left")
    return rows.withColumn(
        "matches", F.coalesce(_filter_best_matches(F.col("matches")), F.array())
    )


def _shingle_templates(templates: DataFrame) -> DataFrame:
    """Each `template` with its `license`, its `shingles` and the `width` of its windows."""
    worded = templates.select("license", words(to_valid_text("text")).alias("words"))
    worded = worded.withColumn("template", F.xxhash64("license", "words"))
    grams = explode_word_ngrams(worded, SHINGLE_WORDS, "template", "license")
    needed = (
        F.floor((F.max("position") + 1) * WINDOW_WIDTH_FACTOR)
        * WINDOW_OVERLAP
        / (WINDOW_OVERLAP - 1)
    )
    width = F.greatest(
        F.pow(2, F.ceil(F.log2(needed))).cast("int"), F.lit(WINDOW_OVERLAP)
    )
    shingles = F.collect_set("gram").alias("shingles")
    return grams.groupBy("template", "license").agg(width.alias("width"), shingles)


def _find_candidate_windows(
    docs: DataFrame, templates: DataFrame, min_containment: float
) -> DataFrame:
    """The windows that hold enough known shingles to contain a template."""
    uses = templates.selectExpr(
        "width", "size(shingles) AS size", "explode(shingles) AS gram"
    )
    known = materialize_for_join(
        uses.groupBy("gram", "width").agg(F.min("size").alias("smallest"))
    )
    grams = explode_word_ngrams(
        docs.withColumn("words", words("text")), SHINGLE_WORDS, "doc_id"
    )
    last = F.floor(F.col("position") / (F.col("width") / WINDOW_OVERLAP))
    covering = F.explode(F.sequence(last - (WINDOW_OVERLAP - 1), last))
    hits = skew_join(grams, known, ["gram"]).withColumn("window", covering)
    windows = hits.groupBy("doc_id", "width", "window").agg(
        F.array_sort(F.collect_set("gram")).alias("shingles"),
        F.min("smallest").alias("smallest"),
        F.min("position").alias("first_word"),
        (F.max("position") + SHINGLE_WORDS).alias("end_word"),
    )
    enough = windows.filter(F.size("shingles") / F.col("smallest") >= min_containment)
    return enough.drop("window", "smallest").withColumn(
        "content", F.xxhash64("width", "shingles")
    )


def _explode_band_keys() -> Column:
    """One row for each band of the MinHash signature of `shingles`."""

    def least(band: Column, row: int) -> Column:
        return F.array_min(
            F.transform("shingles", lambda gram: F.xxhash64(band, F.lit(row), gram))
        )

    def key(band: Column) -> Column:
        return F.xxhash64(
            "width", band, *(least(band, row) for row in range(ROWS_PER_BAND))
        )

    return F.explode(F.transform(F.sequence(F.lit(1), F.lit(NUM_BANDS)), key)).alias(
        "band"
    )


def _compute_containment(contents: DataFrame, templates: DataFrame) -> DataFrame:
    """The exact `containment` of each template that shares a band with a window's `content`."""
    contents = materialize(contents)
    index = materialize_for_join(templates.select("template", _explode_band_keys()))
    retrieved = skew_join(
        contents.select("content", _explode_band_keys()), index, ["band"]
    )
    pairs = retrieved.select("content", "template").distinct().join(contents, "content")
    wanted = broadcast_if_small(templates).selectExpr(
        "template", "license", "shingles AS wanted"
    )
    containment = F.size(F.array_intersect("shingles", "wanted")) / F.size("wanted")
    compared = skew_join(pairs, wanted, ["template"])
    return compared.select("content", "license", containment.alias("containment"))


def _filter_best_matches(matches: Column) -> Column:
    def beats(rival: Column, match: Column) -> Column:
        overlaps = (rival.first_word < match.end_word) & (
            match.first_word < rival.end_word
        )
        return overlaps & (rival.containment > match.containment)

    return F.filter(
        matches, lambda match: ~F.exists(matches, lambda rival: beats(rival, match))
    )
