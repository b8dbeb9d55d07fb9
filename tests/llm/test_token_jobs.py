"""Token files, packing and sharding on small rows that the tests build."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gainwood.llm import packing, sharding, token_files
from gainwood.llm.tokens import read_vocabulary, vocabulary_file, word_encoder

# made up for the test: odd white space, special-token names, combining marks, a very long word and text
ODD_TEXTS = [
    "", None, " ", "a\tb\nc", "Ünï çödé  é ", "don't I'll 'S, it's! ,'s a.b", "x <|endoftext|> y<|startoftext|>", "日本語 テスト。",
    "İ İ €. ×. é. ÷a", " x y ", " \n\n lead", "x" * 5000, "One two. Three four! " * 3000, "no end " * 9000, "same text", "same text",
]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i if i != 5 else None, t, "extra", i) for i, t in enumerate(ODD_TEXTS)] + [(7, "again", "extra", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, start string, part int")


def expected_ids():
    encoder = word_encoder(read_vocabulary(vocabulary_file()))
    encoded = encoder.tokenizer.encode_batch([t or "" for t in [*ODD_TEXTS, "again"]], add_special_tokens=False)
    return [e.ids + [2] for e in encoded]


def test_word_lookup_gives_the_tokenizer_ids():
    ids, counts = word_encoder(read_vocabulary(vocabulary_file())).encode(pa.array([*ODD_TEXTS, "again"]), 2)
    want = expected_ids()
    assert counts.tolist() == list(map(len, want))
    assert ids.tolist() == sum(want, [])


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet="aZé'’.,! \n\té́ß9日<|", max_size=12), max_size=6))
def test_word_lookup_on_any_text(texts):
    encoder = word_encoder(read_vocabulary(vocabulary_file()))
    ids, counts = encoder.encode(pa.array(texts, pa.string()), 2)
    want = [e.ids + [2] for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert counts.tolist() == list(map(len, want)) and ids.tolist() == sum(want, [])


@given(st.lists(st.integers(0, (1 << 32) - 1), max_size=50))
def test_coded_values_come_back(values):
    control, data = token_files.pack_values(np.array(values, np.uint64))
    assert token_files.unpack_values(control, data, len(values)).tolist() == values


def test_token_files_round_trip(spark, odd, tmp_path):
    token_files.write_token_files(odd.repartition(3), str(tmp_path / "files"), vocabulary_file())
    rows = token_files.read_token_files(spark, str(tmp_path / "files")).orderBy("start").collect()
    ids = [r.doc_id for r in rows]
    assert ids[0] is None and ids[1:] == sorted(ids[1:])
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows[:-1])]).tolist()
    want = sorted(((i if i != 5 else -1), w) for i, w in zip([*range(len(ODD_TEXTS)), 7], expected_ids(), strict=True))
    assert sorted((-1 if r.doc_id is None else r.doc_id, np.frombuffer(r.token_ids, "<u4").tolist()) for r in rows) == want


def test_empty_tables_give_empty_results(spark, odd, tmp_path):
    none = odd.where("false")
    token_files.write_token_files(none, str(tmp_path / "files"), vocabulary_file())
    assert token_files.read_token_files(spark, str(tmp_path / "files")).count() == 0
    assert packing.pack_documents(none, vocabulary_file()).count() == 0
    assert sharding.shard_documents(none, 5).count() == 0


@pytest.mark.parametrize("window", [64, 4096])
def test_packing_places_every_token_once(odd, window):
    pieces = packing.pack_documents(odd.coalesce(1), vocabulary_file(), window).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault((p.doc_id, p.doc_tokens), []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    found = []
    for (_, tokens), parts in by_doc.items():
        parts.sort(key=lambda p: p.start)
        ids = b"".join(p.token_ids for p in parts)
        assert len(ids) % (4 * tokens) == 0
        found += [np.frombuffer(ids, "<u4").tolist()] if len(ids) == 4 * tokens else [np.frombuffer(p.token_ids, "<u4").tolist() for p in parts]
    assert sorted(found) == sorted(expected_ids())
    for parts in by_sequence.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == np.cumsum([0, *(p.length for p in parts[:-1])]).tolist()
        assert sum(p.length for p in parts) <= window
    if window == 4096:
        used = sum(p.length for p in pieces)
        assert used > 0.9 * window * (len(by_sequence) - 1)


@given(st.lists(st.tuples(st.integers(1, 9), st.integers(0, 7)), min_size=1, max_size=9))
def test_cuts_are_as_cheap_as_any(steps):
    window = 10
    places = np.cumsum([0, *(s for s, _ in steps)])
    penalties = np.array([0, *(p for _, p in steps)])
    price = lambda path: sum(window - (places[b] - places[a]) + penalties[b] for a, b in zip(path, path[1:], strict=False))
    inner = range(1, len(places) - 1)
    paths = ([0, *(i for k, i in enumerate(inner) if mask >> k & 1), len(places) - 1] for mask in range(1 << len(inner)))
    allowed = [p for p in paths if all(places[b] - places[a] <= window for a, b in zip(p, p[1:], strict=False))]
    assert price(packing.best_cuts(places, penalties, window).tolist()) == min(map(price, allowed))


def test_shards_and_slots(spark, odd):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("é"), (F.col("id") % 50).cast("int")).alias("text"), F.lit(1).alias("shard"))
    rows = sharding.shard_documents(docs, 24).collect()
    assert len(rows) == 6000
    for shard in range(24):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and 150 < len(slots) < 360
    moved = [r for r in rows if r.shard != r.grown_shard]
    assert {r.grown_shard for r in moved} == {24} and 140 < len(moved) < 360
    assert all(r.size == 2 * (r.doc_id % 50) + 8 and r.text_crc32 == zlib.crc32(("é" * (r.doc_id % 50)).encode()) for r in rows)
    strange = sharding.shard_documents(odd, 3).collect()
    assert len(strange) == len(ODD_TEXTS) + 1
    assert sorted((r.shard, r.slot) for r in strange) == sorted({(r.shard, r.slot) for r in strange})


def test_growing_a_rack_moves_documents_only_into_its_subtree(spark):
    ids = spark.range(4000)
    small, grown = {0: {0: [0, 1], 1: [2, 3]}, 1: {2: [4, 5], 3: [6, 7]}}, {0: {0: [0, 1], 1: [2, 3]}, 1: {2: [4, 5], 3: [6, 7, 8]}}
    rows = sharding.place(sharding.place(ids, "id", small, "a"), "id", grown, "b").where("a != b").collect()
    assert rows and all(r.b >= 4 for r in rows)  # into the region that grew
    assert all(r.b >= 6 for r in rows if r.a >= 4)  # within it, into the rack that grew
