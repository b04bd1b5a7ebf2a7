"""Deleting runs of lines that have occurred before, found by winnowing line hashes.

See Schleimer et al., "Winnowing: Local Algorithms for Document Fingerprinting" (2003). Lines
differ widely in length, so grams and windows are measured in words. A line's gram is the hash of
the fewest lines from there on that hold `gram_words` words. The least gram of every window is a
fingerprint, and the window is so wide that any repeated run of `run_words` words shares one.

Each fingerprint is joined with its first occurrence, a common one with the first in like
surroundings, and the match is extended in both directions. A fingerprint carries the hashes of the
lines as far as the next one can be, so the extensions of a long run add up to all of it, and no
join needs a whole document or all pairs of occurrences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moundmart.llm.corpus import deduplicate_by_key, prepare_corpus, to_valid_text
from moundmart.operators.joins import skew_join
from moundmart.operators.sizes import materialize_for_join
from moundmart.sources.folders import materialize

MIN_RUN_WORDS = 20
NGRAM_WORDS = 12

_LINE_FIELDS = ("hash", "words", "line", "start")
_CONTEXT_COLUMNS = ("above", "below")


def find_repeated_runs(
    docs: DataFrame, run_words: int = MIN_RUN_WORDS, gram_words: int = NGRAM_WORDS
) -> DataFrame:
    """The `doc_id`, `first_line` and `last_line` (from 0) of the stretches that repeat.

    A run counts if its whole lines hold `run_words` words and occur earlier: in a document with a
    lesser id, or further up in the same one. So the first occurrence of every line stays. White
    space around a line, and blank lines, are ignored. The stretches of a document do not overlap.
    """
    if not 0 < gram_words <= run_words:
        raise ValueError("gram_words must lie between 1 and run_words")
    prints = materialize(
        _select_fingerprints(
            _explode_lines(prepare_corpus(docs)), run_words, gram_words
        )
    )
    place = F.struct("doc_id", "line")
    repeats = materialize_for_join(prints.groupBy("gram").count().filter("count > 1"))
    keys = F.when(F.col("count") > 2, _hash_context_runs(run_words)).otherwise(
        F.array("gram")
    )
    prints = skew_join(prints, repeats, ["gram"]).withColumn("key", F.explode(keys))
    hashes = (F.col(side)["hash"].alias(side) for side in _CONTEXT_COLUMNS)
    context = F.struct(place.alias("place"), *hashes)
    firsts = prints.groupBy("key").agg(F.min_by(context, place).alias("first"))
    matches = skew_join(prints, firsts, ["key"]).filter(place > F.col("first.place"))
    reach = {
        side: _get_matching_prefix(F.col(side), F.col(f"first.{side}"))
        for side in _CONTEXT_COLUMNS
    }
    extended = matches.withColumns(reach)
    sizes = F.concat("above.words", "below.words")
    total = F.aggregate(sizes, F.col("words"), lambda words, more: words + more)
    runs = extended.filter(total >= run_words).select(
        "doc_id",
        F.coalesce(F.array_min("above.line"), "line").alias("first_line"),
        F.coalesce(F.array_max("below.line"), "line").alias("last_line"),
    )
    return _merge_runs(runs)


def remove_repeated_runs(
    docs: DataFrame, run_words: int = MIN_RUN_WORDS, gram_words: int = NGRAM_WORDS
) -> DataFrame:
    """Each `doc_id` with its remaining `text`, its `removed_lines` and its `original` row.

    A text without such runs comes back as it is, also an empty or null one, and a whole copy comes
    back without words. A repeated id gives one row, a null id none. Only built-in functions run.
    """
    spans = F.array_sort(F.collect_list(F.struct("first_line", "last_line")))
    runs = (
        find_repeated_runs(docs, run_words, gram_words)
        .groupBy("doc_id")
        .agg(spans.alias("runs"))
    )
    rows = deduplicate_by_key(docs).select(
        "doc_id", "text", F.struct("*").alias("original")
    )
    rows = rows.join(materialize_for_join(runs), "doc_id", "left")
    rows = rows.withColumn(
        "lines", F.when(F.isnotnull("runs"), F.split(to_valid_text("text"), "\n"))
    )
    gaps = F.zip_with(
        F.array_prepend("runs.last_line", -1),
        F.array_append("runs.first_line", F.size("lines")),
        lambda last, following: F.slice("lines", last + 2, following - last - 1),
    )
    text = F.when(F.isnull("runs"), F.col("text")).otherwise(
        F.array_join(F.flatten(gaps), "\n")
    )
    removed = F.aggregate(
        "runs", F.lit(0), lambda n, run: n + run.last_line - run.first_line + 1
    )
    removed = F.coalesce(removed, F.lit(0)).cast("long")
    return rows.select(
        "doc_id", text.alias("text"), removed.alias("removed_lines"), "original"
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    """The lines that hold words, each with its `hash` and its number of `words`."""
    lines = docs.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("line", "text")
    )
    content = F.btrim("text", F.lit(" \t\r\f\v"))
    hashed = F.xxhash64(content).alias("hash"), F.regexp_count(
        "text", F.lit(r"\S+")
    ).alias("words")
    return lines.filter(F.col("text").rlike(r"\S")).select("doc_id", "line", *hashed)


def _select_fingerprints(
    lines: DataFrame, run_words: int, gram_words: int
) -> DataFrame:
    """The lines whose `gram` is a window's least, with the lines `above` and `below` them."""
    document = Window.partitionBy("doc_id")
    lines = lines.withColumn("end", F.sum("words").over(document.orderBy("line")))
    lines = lines.withColumn("start", F.col("end") - F.col("words"))
    by_start = document.orderBy("start")
    by_end = document.orderBy("end")
    gram_lines = by_start.rangeBetween(0, gram_words - 1)
    entry = F.struct(*_LINE_FIELDS)
    is_whole = F.sum("words").over(gram_lines) >= gram_words
    upward = F.reverse(
        F.collect_list(entry).over(by_end.rangeBetween(1 - run_words, 0))
    )
    lines = lines.withColumn("upward", upward).withColumns(
        {
            "gram": F.when(
                is_whole, F.xxhash64(F.collect_list("hash").over(gram_lines))
            ),
            "downward": F.collect_list(entry).over(
                by_start.rangeBetween(0, run_words - 1)
            ),
        }
    )
    width = run_words - gram_words
    lines = lines.withColumns(
        {
            "least": F.min("gram").over(by_start.rangeBetween(0, width)),
            "above": F.coalesce(F.lag("upward").over(by_start), F.array()),
            "below": F.coalesce(F.lead("downward").over(by_start), F.array()),
        }
    )
    # No window over a line has a minimum above the line's gram, so the greatest one tells.
    is_chosen = F.col("gram") == F.max("least").over(by_start.rangeBetween(-width, 0))
    chosen = lines.withColumn("is_chosen", is_chosen).filter("is_chosen")
    return chosen.select("gram", "doc_id", *_LINE_FIELDS, *_CONTEXT_COLUMNS)


def _hash_context_runs(run_words: int) -> Column:
    """A hash of each shortest run around a fingerprint that starts or ends at a nearby line."""
    own = F.array(F.struct(*_LINE_FIELDS))
    start = F.col("start")
    nearby = F.concat(F.reverse("above"), own, "below")

    def run_from(edge: Column, downward: bool) -> Column:
        first_word = edge.start if downward else edge.start + edge.words - run_words
        low = F.least(first_word, start)
        high = F.greatest(first_word + run_words - 1, start)
        run = F.filter(
            nearby, lambda line: (line.start + line.words > low) & (line.start <= high)
        )
        return F.xxhash64("gram", run["hash"], start - run[0].start)

    starting = F.transform(F.concat(own, "above"), lambda edge: run_from(edge, True))
    return F.array_union(
        starting, F.transform("below", lambda edge: run_from(edge, False))
    )


def _get_matching_prefix(lines: Column, hashes: Column) -> Column:
    """The leading lines that have these hashes."""
    agree = F.zip_with(lines["hash"], hashes, lambda own, other: own.eqNullSafe(other))
    return F.slice(
        lines, 1, F.array_position(F.array_append(agree, False), False).cast("int") - 1
    )


def _merge_runs(runs: DataFrame) -> DataFrame:
    ordered = Window.partitionBy("doc_id").orderBy("first_line", "last_line")
    reached = F.max("last_line").over(
        ordered.rowsBetween(Window.unboundedPreceding, -1)
    )
    runs = runs.withColumn("is_new", F.col("first_line") > reached + 1)
    runs = runs.withColumn("stretch", F.count_if("is_new").over(ordered))
    ends = F.min("first_line").alias("first_line"), F.max("last_line").alias(
        "last_line"
    )
    return runs.groupBy("doc_id", "stretch").agg(*ends).drop("stretch")
