"""Detect credentials with regex patterns and a conditional random field (CRF) for those they miss.

The CRF gives each token a BIO (begin, inside, outside) tag based on its shape, the surrounding
words and the type of file. It is trained on corpus excerpts that are labelled by the patterns and
augmented with synthetic credentials and hard negatives.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundmart.llm import crf
from moundmart.llm.batches import slice_text_batches
from moundmart.llm.corpus import sample_by_hash, prepare_corpus
from moundmart.llm.secret_examples import Example, generate_examples
from moundmart.llm.secret_features import TokenizedBatch

# The regex for each kind and the minimum length of its last group, which captures the secret.
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
TAGGED_KIND = "tagged"
PLACEHOLDER = "[SECRET]"
TRAINING_EXCERPTS = 3000
EXCERPT_CHARACTERS = 90
TAGGING_SLICE_BYTES = 512 << 10

# A span's start, end and kind.
Span = tuple[int, int, str]

_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"start": pa.int64(), "end": pa.int64(), "kind": pa.string()})
)
_SCAN_SCHEMA = "doc_id long, text string, spans array<struct<start: long, end: long, kind: string>>"


def train_tagger(docs: DataFrame, num_excerpts: int = TRAINING_EXCERPTS) -> crf.Crf:
    """Train the tagger on short excerpts of up to `num_excerpts` documents. `docs` may be empty."""
    max_start = F.greatest(F.length("text") - EXCERPT_CHARACTERS, F.lit(1))
    excerpt = F.substr(
        "text", F.pmod(F.hash("doc_id"), max_start) + 1, F.lit(EXCERPT_CHARACTERS)
    )
    trimmed_excerpt = F.regexp_replace(excerpt, r"^\S*\s|\s\S*$", "")
    sample = sample_by_hash(
        prepare_corpus(docs).select("doc_id", trimmed_excerpt), num_excerpts
    )
    base_examples = [
        (text, [match.span(1) for _, match in _iter_pattern_matches(text)])
        for _, text in sorted(sample.collect())
    ]
    return fit_tagger(list(generate_examples(base_examples, num_excerpts)))


def fit_tagger(examples: Sequence[Example]) -> crf.Crf:
    """Fit the tagger on short texts with labelled secret spans."""
    tokens = TokenizedBatch([text.encode() for text, _ in examples])
    tags = np.full(len(tokens.starts), crf.OUTSIDE)
    for (text, spans), text_start in zip(examples, tokens.text_starts):
        for span in spans:
            start, end = (text_start + len(text[:offset].encode()) for offset in span)
            first_token = np.searchsorted(tokens.ends, start, "right")
            tags[first_token : np.searchsorted(tokens.starts, end)] = crf.INSIDE
            tags[first_token] = crf.BEGIN
    features = np.array(
        [values[tokens.is_real] for values in tokens.features()], np.int64
    )
    return crf.fit(
        features, tags[tokens.is_real], np.bincount(tokens.owners[tokens.is_real])
    )


def scan_secrets(docs: DataFrame, tagger: crf.Crf) -> DataFrame:
    """Return each `doc_id` with its redacted `text` and its `spans` (`start`, `end`, `kind`).

    All pattern matches are reported, even if they overlap. Tagger spans are reported unless the
    pattern matches cover them. An empty or null text has no spans and is returned as an empty
    string. Rows are independent, so each is redacted during the scan, without a shuffle. Duplicate
    ids yield one row and null ids are dropped.
    """
    docs = prepare_corpus(docs)
    broadcast_params = docs.sparkSession.sparkContext.broadcast(
        (tagger.weights, tagger.transitions)
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = crf.Crf(*broadcast_params.value)
        for batch in slice_text_batches(batches, TAGGING_SLICE_BYTES):
            text, spans = _scan_batch(batch["text"], model)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": text, "spans": spans}
            )

    return docs.mapInArrow(scan_partition, _SCAN_SCHEMA)


def find_tagged_spans(
    batch: pa.Array, tagger: crf.Crf
) -> Iterator[tuple[int, str, int, int]]:
    """Yield the row index, kind, start and end of each run of tokens tagged as a secret."""
    encoded = batch.cast(pa.binary()).to_pylist()
    tokens = TokenizedBatch(encoded)
    emissions = tagger.emissions(tokens.features())
    tags = tagger.decode(np.where(tokens.is_real, emissions, crf.IMPOSSIBLE_SCORE))
    tagged = np.flatnonzero(tags)
    first_tokens = tagged[
        (tags[tagged] == crf.BEGIN) | (tags[tagged - 1] == crf.OUTSIDE)
    ]
    last_tokens = tagged[tags[tagged + 1] != crf.INSIDE]
    for row, runs in groupby(
        zip(first_tokens, last_tokens), lambda run: int(tokens.owners[run[0]])
    ):
        # Map byte offsets to code point offsets by counting UTF-8 non-continuation bytes.
        char_offsets = np.append(
            0, np.cumsum(np.frombuffer(encoded[row], np.uint8) >> 6 != 0b10)
        )
        for first, last in runs:
            byte_span = (
                np.array([tokens.starts[first], tokens.ends[last]])
                - tokens.text_starts[row]
            )
            yield row, TAGGED_KIND, *char_offsets[byte_span].tolist()


def redact(text: str, spans: Sequence[Span]) -> tuple[str, list[Span]]:
    """Return the redacted text and sorted spans, omitting tagger spans that are already covered."""
    parts, reported_spans, covered_end = [], [], 0
    for start, end, kind in sorted(
        spans, key=lambda span: (span[0], -span[1], span[2] == TAGGED_KIND)
    ):
        if end > covered_end or kind != TAGGED_KIND:
            reported_spans.append((start, end, kind))
        if end > covered_end:
            parts += [text[covered_end:start], PLACEHOLDER]
            covered_end = end
    return "".join([*parts, text[covered_end:]]), sorted(reported_spans)


def _scan_batch(batch: pa.Array, tagger: crf.Crf) -> tuple[pa.Array, pa.Array]:
    """Return the redacted texts and their spans. Only texts containing a secret are rewritten."""
    spans_by_row = defaultdict(list)
    for row, kind, start, end in (
        *_find_pattern_spans(batch),
        *find_tagged_spans(batch, tagger),
    ):
        spans_by_row[row].append((start, end, kind))
    redacted = [None] * len(batch)
    reported_spans = [[] for _ in range(len(batch))]
    for row, spans in spans_by_row.items():
        redacted[row], reported_spans[row] = redact(batch[row].as_py(), spans)
    return pc.coalesce(pa.array(redacted, batch.type), batch), pa.array(
        reported_spans, _SPANS_ARROW_TYPE
    )


def _iter_pattern_matches(text: str) -> Iterator[tuple[str, re.Match]]:
    for kind, (pattern, min_length) in PATTERNS.items():
        matches = re.finditer(pattern, text, re.ASCII)
        yield from ((kind, match) for match in matches if len(match[1]) >= min_length)


def _find_pattern_spans(batch: pa.Array) -> Iterator[tuple[int, str, int, int]]:
    # Prefilter with Arrow's fast regex engine so only matching texts are searched for offsets.
    has_match = pc.match_substring_regex(
        batch, "|".join(pattern for pattern, _ in PATTERNS.values())
    )
    for row in pc.indices_nonzero(has_match).to_pylist():
        yield from (
            (row, kind, *match.span())
            for kind, match in _iter_pattern_matches(batch[row].as_py())
        )
