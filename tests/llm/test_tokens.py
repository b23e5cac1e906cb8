"""Token counts, packing and training order against the tokenizer library."""

from __future__ import annotations

import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from made_documents import empty_table, odd_documents, odd_table
from tokenizers import Tokenizer

from mergeline.llm.bpe_count import MergeCounter, count_tokens
from mergeline.llm.packing import pack_documents
from mergeline.llm.token_ids import IdEncoder
from mergeline.llm.training_order import permuted, read_training_order, write_training_order
from mergeline.session import write_and_reread


@pytest.fixture(scope="module")
def library(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


def ids_of(library, text) -> list[int]:
    return library.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def both(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as f:
        description = f.read()
    return MergeCounter(description), IdEncoder(description)


PARTS = ["a", "the", "ing", " ", "  ", "\n", "\t", "'s", "'ll", "é", "12", "½", "²", "　", "\x1c", "\u0085", "!", "漢", "_", "\xa0", "👩", "<|endoftext|>"]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=14).map("".join))
def test_any_text_is_counted_and_encoded_as_the_library_does(library, both, text):
    counter, encoder = both
    expected = ids_of(library, text)
    assert counter.count(text) == len(expected)
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected


def test_encoding_keeps_nothing_of_the_texts(both):
    encoder = both[1]
    tracemalloc.start()
    try:
        for i in range(5_000):
            encoder.encode(f"lot {i}a {i}b {i}c")
        kept, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert kept < 100_000


def test_counts_of_odd_rows(spark, library, tokenizer_file):
    got = Counter(map(tuple, count_tokens(odd_table(spark), tokenizer_file, limit=100).collect()))
    expected = Counter()
    for doc, text, _ in odd_documents():
        n = len(ids_of(library, text))
        expected[doc, len((text or "").encode()), n, n > 100] += 1
    assert got == expected
    assert count_tokens(empty_table(spark), tokenizer_file, limit=9).count() == 0


@pytest.mark.parametrize("partitions", [1, 5])
def test_packed_pieces_rebuild_every_document(spark, library, tokenizer_file, partitions):
    window = 256
    rows = pack_documents(odd_table(spark).repartition(partitions), tokenizer_file, window=window).collect()
    sequences, docs = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        docs[r.doc_id].append((r.start, r.length, r.ids_crc32, r.doc_tokens))
    tokens = padding = 0
    for pieces in sequences.values():
        size = 0
        for offset, length in sorted(pieces):
            assert offset == size
            size += length
        assert size <= window
        tokens += size
        padding += 0 if size & (size - 1) == 0 else window - size
    assert padding < 0.05 * tokens
    texts = {doc: text for doc, text, _ in odd_documents()}
    times = Counter(doc for doc, _, _ in odd_documents())
    assert docs.keys() == texts.keys()
    for doc, pieces in docs.items():
        ids = np.array([*ids_of(library, texts[doc]), 1], "<u4")
        assert sum(length for _, length, _, _ in pieces) == times[doc] * len(ids)
        for start, length, crc, total in pieces:
            assert total == len(ids)
            assert crc == zlib.crc32(ids[start : start + length].tobytes())
    assert pack_documents(empty_table(spark), tokenizer_file).count() == 0


@pytest.mark.parametrize("total", [1, 2, 3, 5, 64, 65, 1000])
def test_slots_are_a_permutation(total):
    assert sorted(permuted(np.arange(total), total, 7)) == list(range(total))
    if total > 60:
        assert permuted(np.arange(total), total, 7).tolist() != permuted(np.arange(total), total, 8).tolist()


def test_shards_hold_all_tokens_and_can_be_read_from_any_slot(spark, library, tokenizer_file, scratch):
    docs = odd_table(spark).repartition(3)
    rows = sorted(write_training_order(docs, tokenizer_file, scratch, key=5, window=64, shard_sequences=100).collect())
    stored = list(read_training_order(scratch))
    assert [r.slot for r in rows] == list(range(len(stored)))
    assert [r.ids_crc32 for r in rows] == [zlib.crc32(s.tobytes()) for s in stored]
    got = Counter(t for r, s in zip(rows, stored) for t in s[: r.n_tokens].tolist())
    assert got == Counter(t for _, text, _ in odd_documents() for t in [*ids_of(library, text), 1])
    assert {d for r in rows for d in r.doc_ids} == {doc for doc, _, _ in odd_documents()}
    later = list(read_training_order(scratch, 130))
    assert len(later) == len(stored) - 130 and (later[0] == stored[130]).all()


def test_undoing_the_order_gives_the_documents_one_after_the_other(spark, library, tokenizer_file, scratch):
    docs = write_and_reread(odd_table(spark).repartition(3), "odd-documents")
    rows = {r.slot: r for r in write_training_order(docs, tokenizer_file, scratch, key=5, window=64, shard_sequences=100).collect()}
    stored = list(read_training_order(scratch))
    slots = permuted(np.arange(len(stored)), len(stored), 5).tolist()
    tokens = [t for slot in slots for t in stored[slot][: rows[slot].n_tokens].tolist()]
    owners = [(doc, t) for doc, text in docs.select("doc_id", "text").collect() for t in [*ids_of(library, text), 1]]
    assert tokens == [t for _, t in owners]
    at = 0
    for slot in slots:
        inside = [doc for doc, _ in owners[at : at + rows[slot].n_tokens]]
        assert set(rows[slot].doc_ids) == set(inside) and rows[slot].doc_ids[0] == inside[0] and rows[slot].doc_ids[-1] == inside[-1]
        at += rows[slot].n_tokens


def test_an_empty_table_has_no_shards(spark, tokenizer_file, scratch):
    assert write_training_order(empty_table(spark), tokenizer_file, scratch, key=1).count() == 0
    assert list(read_training_order(scratch)) == []
