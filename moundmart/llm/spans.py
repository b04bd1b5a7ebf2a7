"""Find and replace text spans. Offsets are in code points and end offsets are exclusive."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moundmart.operators.frames import stack_rows
from moundmart.operators.sizes import materialize_for_join

_FIXED_WIDTH_ENCODING = "UTF-32"
_BYTES_PER_CHAR = 4
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def find_pattern_matches(docs: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """Return `doc_id`, `kind`, `start`, `end` and `value` for each pattern's leftmost matches."""

    def split_on_pattern(pattern: str) -> Column:
        gaps = F.split("text", pattern)
        values = F.regexp_extract_all("text", F.lit(pattern), 0)
        pairs = F.arrays_zip(gaps.alias("gap"), values.alias("value"))
        return F.when(F.col("text").rlike(pattern), pairs)

    pattern_rows = (
        {"kind": F.lit(kind), "pieces": split_on_pattern(pattern)}
        for kind, pattern in patterns.items()
    )
    segments = docs.select("doc_id", stack_rows(pattern_rows))
    segments = segments.select(
        "doc_id", "kind", F.posexplode("pieces").alias("number", "piece")
    )
    segment_length = F.length("piece.gap") + F.length("piece.value")
    matches = segments.select(
        "doc_id", "kind", "number", "piece.value", segment_length.alias("step")
    )
    end = F.sum("step").over(Window.partitionBy("doc_id", "kind").orderBy("number"))
    matches = matches.filter(F.isnotnull("value")).withColumn("end", end)
    return matches.selectExpr(
        "doc_id", "kind", "end - length(value) AS start", "end", "value"
    )


def build_placeholder(kind: Column | str) -> Column:
    """Return the placeholder for a redacted span: its uppercased kind in square brackets."""
    return F.concat(F.lit("["), F.upper(kind), F.lit("]"))


def redact(
    docs: DataFrame, spans: DataFrame, secondary_kinds: Collection[str] = ()
) -> DataFrame:
    """Return each `doc_id` with its redacted `text` and its `spans` (`start`, `end`, `kind`).

    Each span is replaced by its `replacement`. A span nested in another does not affect the text,
    and is also omitted from the output if its kind is in `secondary_kinds`.
    """
    is_secondary = F.col("kind").isin(*secondary_kinds)
    window = Window.partitionBy("doc_id").orderBy(
        "start", F.desc("end"), is_secondary, "kind"
    )
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("covered", F.coalesce(prev_max_end, F.lit(0)))
    extends_coverage = F.col("end") > F.col("covered")
    edit = F.when(extends_coverage, F.struct("covered", "start", "replacement"))
    spans_by_doc = spans.filter(extends_coverage | ~is_secondary).groupBy("doc_id")
    spans_by_doc = spans_by_doc.agg(
        F.array_sort(F.collect_list(F.struct("start", "end", "kind"))).alias("spans"),
        F.array_sort(F.collect_list(edit)).alias("edits"),
        F.max("end").alias("last"),
    )
    joined = docs.join(materialize_for_join(spans_by_doc), "doc_id", "left")
    # A fixed-width encoding allows slicing by offset without scanning from the start of the text.
    encoded_text = F.array(F.encode("text", _FIXED_WIDTH_ENCODING))
    edited = F.transform(encoded_text, lambda text: _apply_edits(text, F.col("edits")))[
        0
    ]
    redacted = F.concat(edited, F.substr("text", F.col("last") + 1))
    text = F.when(F.isnull("edits"), F.col("text")).otherwise(redacted)
    return joined.select(
        "doc_id", text.alias("text"), F.coalesce("spans", F.array()).alias("spans")
    )


def _apply_edits(encoded_text: Column, edits: Column) -> Column:
    """Apply the edits and return the text up to the end of the last one."""

    def build_segment(edit: Column) -> Column:
        start = edit.covered * _BYTES_PER_CHAR + 1
        length = (edit.start - edit.covered) * _BYTES_PER_CHAR
        gap = F.concat(F.lit(_BYTE_ORDER_MARK), F.substr(encoded_text, start, length))
        return F.concat(F.decode(gap, _FIXED_WIDTH_ENCODING), edit.replacement)

    return F.array_join(F.transform(edits, build_segment), "")
