"""Executor-side text tokenization using the `tokenizers` library."""

from __future__ import annotations

import os
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from moundmart.llm.batches import release_memory, compute_row_offsets, split_words

DEFAULT_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
ENCODING_SLICE_BYTES = 4 << 20
MAX_CACHED_WORDS = 1_000_000
WORDS_PER_CALL = 500

_IDS_ARROW_TYPE = pa.list_(pa.int32())
_SEPARATOR = "7"
_PROBE_TEXT = " It's 42,  naïve\n\tWORDS (and) more... why? a.b; c!"
_IS_CLOSING_PUNCTUATION = bytes(chr(byte) in ".,;:!?" for byte in range(256))
_IS_LETTER = np.array([chr(byte) in string.ascii_letters for byte in range(256)])


class BroadcastTokenizer:
    """A tokenizer that is read once, broadcast to the executors and loaded once per worker.

    If `path` is omitted, the default tokenizer is read from the `TOKENIZER_DIR` directory.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, eos_id: int = EOS_TOKEN_ID
    ):
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        self._shared = spark.sparkContext.broadcast(
            {"definition": file.read_text("utf-8")}
        )
        self._end_id = eos_id

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, with the EOS token appended."""
        # Workers reuse broadcast values across tasks, so the encoder's word cache is reused too.
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"])
        offsets, ids = state["encoder"].encode(texts)
        release_memory()
        with_eos = np.insert(ids, offsets[1:], self._end_id)
        return pa.ListArray.from_arrays(
            offsets + np.arange(len(offsets), dtype=np.int32), with_eos
        )


class Encoder:
    """Encodes batches of texts, caching token ids per word if the tokenizer supports it.

    Caching requires a tokenizer that drops whitespace and splits at digits and between letters and
    punctuation. This is checked with a probe text; other tokenizers encode whole texts instead.
    """

    def __init__(self, definition: str, cached_words: int = MAX_CACHED_WORDS):
        # Disable tokenizer parallelism, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separator = self._each([_SEPARATOR]).flatten().to_numpy()
        self._cached_words = cached_words
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _IDS_ARROW_TYPE)
        self._uses = np.zeros(0, np.int32)
        probe_words = _separate_punctuation(pa.array([_PROBE_TEXT]))[0].as_py().split()
        self._by_word = (
            self._together(probe_words).flatten() == self._each([_PROBE_TEXT]).flatten()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-text offsets (plus the final end offset) and the flattened token ids."""
        if not self._by_word:
            text_ids = self._each(texts.to_pylist())
            return text_ids.offsets.to_numpy(), text_ids.flatten().to_numpy()
        rows, word_indices, vocabulary = split_words(
            _separate_punctuation(texts.cast(pa.string()))
        )
        ids_per_word = self._vocabulary_ids(vocabulary).take(word_indices)
        offsets = ids_per_word.offsets.to_numpy()[compute_row_offsets(rows, len(texts))]
        return offsets, ids_per_word.flatten().to_numpy()

    def _each(self, texts: list[str]) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], _IDS_ARROW_TYPE)

    def _together(self, words: list[str]) -> pa.ListArray:
        """Encode words as one separator-delimited string. Matches `_each` but is twice as fast."""
        ids = self._each([_SEPARATOR.join([*words, ""])]).flatten().to_numpy()
        word_ends = np.flatnonzero(np.isin(ids, self._separator))
        if len(word_ends) != len(words):
            return self._each(words)
        offsets = np.append(0, word_ends - np.arange(len(word_ends))).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.delete(ids, word_ends))

    def _vocabulary_ids(self, vocabulary: pa.Array) -> pa.ListArray:
        if len(self._words) > self._cached_words:
            self._forget_rare_words()
        vocab_indices = (
            pc.index_in(self._words, value_set=vocabulary).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(vocab_indices >= 0)
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[hits]] = hits
        self._uses[hits] += 1
        misses = np.flatnonzero(cache_indices < 0)
        # Words containing the separator force the per-word fallback, so batch them together.
        misses = misses[
            np.argsort(
                pc.match_substring(vocabulary.take(misses), _SEPARATOR), kind="stable"
            )
        ]
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._learn(vocabulary.take(misses))
        return self._ids.take(cache_indices)

    def _learn(self, words: pa.Array) -> None:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        chunks = (
            word_list[i : i + WORDS_PER_CALL]
            for i in range(0, len(words), WORDS_PER_CALL)
        )
        self._ids = pa.concat_arrays([self._ids, *map(self._together, chunks)])
        self._words = pa.concat_arrays([self._words, words])
        self._uses = np.pad(self._uses, (0, len(words)))

    def _forget_rare_words(self) -> None:
        most_used = np.argsort(-self._uses, kind="stable")[
            : self._cached_words * 2 // 3
        ]
        self._words, self._ids = self._words.take(most_used), self._ids.take(most_used)
        self._uses = self._uses[most_used] // 2


def _separate_punctuation(texts: pa.StringArray) -> pa.StringArray:
    """Insert a space between a letter and closing punctuation to reduce the distinct word count."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    data = data[offsets[0] : offsets[-1]].to_pybytes()
    byte_values = np.frombuffer(data, np.uint8)
    punct_indices = np.flatnonzero(
        np.frombuffer(data.translate(_IS_CLOSING_PUNCTUATION), bool)
    )
    punct_indices = punct_indices[_IS_LETTER[byte_values[punct_indices - 1]]]
    offsets = (
        offsets - offsets[0] + np.searchsorted(punct_indices, offsets - offsets[0])
    ).astype(np.int32)
    spaced = np.insert(byte_values, punct_indices, ord(" "))
    return pa.StringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), pa.py_buffer(spaced)
    )
