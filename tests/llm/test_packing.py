import os
from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quayside.llm import tokens
from quayside.llm.packing import RoundRobin, assemble_windows, pack_by_mixture
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
)
from tests.support import assert_rows, fail_first_task_attempt, create_df


def get_tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


def assert_valid_windows(chunks, window_size):
    """Assert that windows have no gaps or overlaps and that all but the last are full."""
    sorted_chunks = sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset))
    global_offsets = accumulate((chunk.length for chunk in sorted_chunks), initial=0)
    for chunk, global_offset in zip(sorted_chunks, global_offsets):
        assert (chunk.sequence_id, chunk.offset) == divmod(global_offset, window_size)
        assert 0 < chunk.length <= window_size - chunk.offset


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 20)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = tokens.Encoder(Path(get_tokenizer_path(name)).read_text())
    fragments = st.sampled_from(
        [*" \t\n\v\f\r\x1c\x85\u00a0\u0301", "'s", "Σ", "12", "<|endoftext|>"]
    )

    @settings(deadline=None)
    @given(st.lists(st.lists(fragments | st.text(max_size=3)).map("".join), min_size=1))
    def assert_token_ids_match(texts):
        token_ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids[start:stop].tolist() for start, stop in pairwise(offsets)
        ] == expected

    assert_token_ids_match()


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 3000), st.integers(0, 9)), min_size=1, max_size=6)
)
def test_rounds_are_full_until_all_queues_are_exhausted(queues):
    lengths, weights = zip(*queues)
    schedule = RoundRobin(lengths, weights, 64)
    rounds = np.arange(sum(lengths) // 64 + 3)
    cumulative_tokens = np.array(
        [schedule.sent(np.full(len(rounds), i), rounds)[0] for i in range(len(queues))]
    )
    assert (np.diff(cumulative_tokens) >= 0).all() and tuple(
        cumulative_tokens[:, -1]
    ) == lengths
    assert (
        cumulative_tokens.sum(axis=0) == np.minimum(rounds * 64, sum(lengths))
    ).all()


def test_deficits_do_not_accumulate_over_billions_of_windows():
    schedule = RoundRobin([10**14] * 3, [1, 1, 1], 4096)
    rounds = np.full(3, 10**10 + 1)
    cumulative_tokens, _ = schedule.sent(np.arange(3), rounds)
    assert (
        cumulative_tokens.sum() == 4096 * rounds[0] and np.ptp(cumulative_tokens) <= 1
    )


def test_windows_match_target_mixture_until_a_source_is_exhausted(spark):
    rows = [(i, generate_text(i, 5 + i % 40), "abc"[i % 3]) for i in range(300)]
    docs_df = fail_first_task_attempt(
        create_df(spark, DOCUMENT_SCHEMA, *rows).repartition(5)
    )
    weights = {"a": 4, "b": 2, "c": 1}
    packed_df = pack_by_mixture(
        docs_df, get_tokenizer_path(), 2, window=100, weights=weights
    )
    chunks = packed_df.collect()
    tokens_by_window = defaultdict(Counter)
    assert_valid_windows(chunks, 100)
    for chunk in chunks:
        tokens_by_window[chunk.sequence_id][chunk.source] += chunk.length
    for sequence_id in range(
        max(chunk.sequence_id for chunk in chunks if chunk.source == "a")
    ):
        assert [
            tokens_by_window[sequence_id][source] for source in "abc"
        ] == pytest.approx([57.1, 28.6, 14.3], abs=1.5)

    windows = {
        row.sequence_id: row
        for row in assemble_windows(packed_df, 100, pad_id=7).collect()
    }
    for chunk in chunks:
        window = windows[chunk.sequence_id]
        assert unpack_token_ids(window.ids)[chunk.offset :][
            : chunk.length
        ] == unpack_token_ids(chunk.ids)
        assert unpack_token_ids(window.ids)[window.n_tokens :] == [7] * (
            100 - window.n_tokens
        )
        assert chunk.offset in window.offsets


def test_windows_preserve_proportions_with_hundreds_of_sources(spark):
    rows = [(i, generate_text(i, 100), f"source {i % 200}") for i in range(600)]
    rows += [(600, "a b", None), (601, "a b c", "tiny")]
    chunks = pack_by_mixture(
        create_df(spark, DOCUMENT_SCHEMA, *rows), get_tokenizer_path(), 2
    ).collect()
    assert_valid_windows(chunks, 4096)
    tokens_by_window = defaultdict(Counter)
    tokens_by_source = Counter()
    tokens_by_doc = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.sequence_id):
        assert chunk.start == tokens_by_doc[chunk.doc_id]
        tokens_by_doc[chunk.doc_id] += chunk.length
        tokens_by_window[chunk.sequence_id][chunk.source] += chunk.length
        tokens_by_source[chunk.source] += chunk.length
    assert len(tokens_by_doc) == len(rows) and len(tokens_by_window) > 10
    assert tokens_by_doc == {chunk.doc_id: chunk.doc_tokens for chunk in chunks}
    expected_shares = [
        4096 * n_tokens / tokens_by_source.total()
        for n_tokens in tokens_by_source.values()
    ]
    for sequence_id in range(len(tokens_by_window) - 1):
        assert [
            tokens_by_window[sequence_id][source] for source in tokens_by_source
        ] == pytest.approx(expected_shares, abs=2)


def test_edge_case_documents_round_trip_through_packing(spark):
    chunks = pack_by_mixture(
        create_documents_df(spark, *EDGE_CASE_DOCUMENTS),
        get_tokenizer_path(),
        2,
        max_queues=2,
    )
    chunks = chunks.collect()
    reassembled_docs = defaultdict(list)
    assert_valid_windows(chunks, 4096)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        doc_token_ids = reassembled_docs[chunk.doc_id, chunk.copy, chunk.doc_tokens]
        assert chunk.start == len(doc_token_ids)
        doc_token_ids += unpack_token_ids(chunk.ids)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    encoded_docs = [
        (doc_id, [*tokenizer.encode(text or "").ids, 2])
        for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    ]
    assert_rows(
        [
            (doc_id, n_tokens, tuple(ids))
            for (doc_id, _, n_tokens), ids in reassembled_docs.items()
        ],
        [(doc_id, len(ids), tuple(ids)) for doc_id, ids in encoded_docs],
    )
