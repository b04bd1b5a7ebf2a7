"""Tests for encoding, token files and sequence packing against direct tokenizer calls."""

from __future__ import annotations

from collections import defaultdict
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.orc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moundmart.llm.packing import (
    pack_documents,
    compute_piece_cost,
    place,
    to_sequences,
)
from moundmart.llm.token_files import (
    ROWS_PER_INDEX_ENTRY,
    read_token_files,
    write_token_files,
)
from moundmart.llm.tokens import (
    DEFAULT_TOKENIZER,
    Encoder,
    BroadcastTokenizer,
    Tokenizer,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, index_by_id, make_corpus, prose

TEXTS = [*(prose(i, 3 * i) for i in range(60)), *EDGE_CASE_TEXTS]
EDGE_CASE_FRAGMENTS = [
    " ",
    "\n",
    "\x01",
    "\x1c",
    "\x85",
    "́",
    "e",
    "Σ",
    "'s",
    "<|endoftext|>",
    "7",
    "!",
    ".",
]


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_word_cache_preserves_token_ids(vocabularies, name):
    tokenizer_json = (vocabularies / name).read_text("utf-8")
    encoder = Encoder(tokenizer_json, cached_words=20)
    reference = Tokenizer.from_str(tokenizer_json)

    @settings(deadline=None, max_examples=200, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4)).map(
                "".join
            )
        )
    )
    def assert_matches_reference(texts):
        offsets, token_ids = encoder.encode(pa.array(texts, pa.string()))
        actual = [
            token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ]
        assert actual == [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_matches_reference()


def test_token_files_round_trip_in_document_order(
    spark, tmp_path, configure, plain_ids
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    path = tmp_path / "tokens"
    write_token_files(make_corpus(spark, TEXTS), str(path), BroadcastTokenizer(spark))
    expected = list(map(plain_ids, TEXTS))
    starts = accumulate(map(len, expected), initial=0)
    assert list(index_by_id(read_token_files(spark, str(path))).values()) == [
        {"start": start, "n_tokens": len(token_ids), "ids": token_ids}
        for token_ids, start in zip(expected, starts)
    ]
    files = sorted(path.glob("*.orc"))
    stored_doc_ids = [
        id
        for file in files
        for id in pyarrow.orc.read_table(file)["doc_id"].to_pylist()
    ]
    assert len(files) > 1 and stored_doc_ids == list(range(len(TEXTS)))


def test_token_files_have_stripes_indexes_and_bloom_filters(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.files.maxPartitionBytes": "32k",
        }
    )
    docs_df = spark.range(0, 12_000, 2).selectExpr(
        "id AS doc_id", "sha2(string(id), 256) AS text"
    )
    write_token_files(
        docs_df,
        str(tmp_path / "tokens"),
        BroadcastTokenizer(spark),
        stripe_bytes=1 << 15,
    )
    (file,) = map(str, (tmp_path / "tokens").glob("*.orc"))
    apache = spark._jvm.org.apache
    options = apache.orc.OrcFile.readerOptions(spark._jsc.hadoopConfiguration())
    reader = apache.orc.OrcFile.createReader(apache.hadoop.fs.Path(file), options)
    assert (
        len(reader.getStripes()) > 1
        and reader.getRowIndexStride() == ROWS_PER_INDEX_ENTRY
    )
    footer = reader.rows().readStripeFooter(reader.getStripes()[0])
    streams = {
        (stream.getColumn(), stream.getKind().name())
        for stream in footer.getStreamsList()
    }
    assert {(1, "ROW_INDEX"), (1, "BLOOM_FILTER_UTF8")} <= streams
    _, *encodings = (column.getKind().name() for column in footer.getColumnsList())
    assert set(encodings) == {"DIRECT_V2"}

    stored_df = spark.read.orc(file)
    assert stored_df.selectExpr("spark_partition_id()").distinct().count() > 1

    def count_scanned_rows(doc_id: int) -> int:
        filtered_df = stored_df.filter(f"doc_id = {doc_id}")
        filtered_df.collect()
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert (
        count_scanned_rows(5001) == 0 < count_scanned_rows(5000) <= ROWS_PER_INDEX_ENTRY
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 200)), st.integers(1, 64))
def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity(lengths, capacity):
    n_sequences = -(-sum(lengths) // capacity)
    used_tokens = [0] * n_sequences
    costs = [0.0] * n_sequences
    covered_offsets = defaultdict(list)
    for piece in place(lengths, capacity, 16):
        feasible_costs = [
            cost
            for cost, used in zip(costs, used_tokens)
            if used + piece.length <= capacity
        ]
        assert (
            costs[piece.sequence] == min(feasible_costs)
            and piece.offset == used_tokens[piece.sequence]
        )
        used_tokens[piece.sequence] += piece.length
        costs[piece.sequence] += compute_piece_cost(piece.length, 16)
        covered_offsets[piece.document] += range(
            piece.start, piece.start + piece.length
        )
    assert max(used_tokens, default=0) <= capacity
    assert [sorted(covered_offsets[n]) for n in range(len(lengths))] == [
        list(range(n)) for n in lengths
    ]


def test_packing_balances_cost_for_mixed_length_documents():
    lengths = Random(1).sample([400] * 10 + [20] * 300, 310)
    costs = defaultdict(float)
    for piece in place(lengths, 1000, 100):
        costs[piece.sequence] += compute_piece_cost(piece.length, 100)
    assert list(costs.values()) == [2720] * 10


def test_packed_sequences_contain_every_token_once(spark, plain_ids):
    pieces_df = pack_documents(
        make_corpus(spark, TEXTS), BroadcastTokenizer(spark), 512, pool_bytes=200_000
    )
    sequences = index_by_id(to_sequences(pieces_df, 512, pad_id=7), "sequence_id")
    actual = defaultdict(list)
    for piece in sorted(pieces_df.collect()):
        token_ids = np.frombuffer(sequences[piece.sequence_id]["ids"], "<u4")
        assert piece.start == len(actual[piece.doc_id])
        actual[piece.doc_id] += token_ids[piece.offset :][: piece.length].tolist()
    assert actual == dict(enumerate(map(plain_ids, TEXTS)))
    padding = [
        np.frombuffer(row["ids"], "<u4").reshape(512)[sum(row["lengths"]) :]
        for row in sequences.values()
    ]
    assert set(np.concatenate(padding)) == {7} and sum(map(len, padding)) < 3 * 512
