"""Packing: every id in exactly one place, sequences without gaps, and ids equal to the tokenizer's own."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from profitloom.llm.packing import END_ID, _memory, pack_documents, plan
from profitloom.llm.pieces import ids_of

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 50), st.integers(1, 400), max_size=30))
def test_plan_places_every_piece_once(histogram):
    filled = defaultdict(list)
    ranks = defaultdict(set)
    for length, first, after, sequence, each, offset in plan(histogram, 50):
        assert (after - first) % each == 0 and not ranks[length] & set(range(first, after))
        ranks[length] |= set(range(first, after))
        for r in range(after - first):
            filled[sequence + r // each].append((offset + r % each * length, length))
    assert {k: len(v) for k, v in ranks.items()} == histogram and all(max(v) < len(v) for v in ranks.values())
    assert sorted(filled) == list(range(len(filled)))
    for places in filled.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 50


def test_plan_stays_small_for_any_corpus():
    places = plan({n: 10**12 // n for n in range(1, 4097)}, 4096)
    tokens = sum(10**12 // n * n for n in range(1, 4097))
    sequences = max(p[3] + (p[2] - p[1]) // p[4] for p in places)
    assert len(places) < 50_000 and sequences * 4096 < tokens * 1.001


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(st.one_of(st.sampled_from(" \n\t'saΣσ,9é́　\x0b\x85<|>"), st.characters(codec="utf-8")), max_size=40)), max_size=5))
def test_pieces_give_the_tokenizers_ids(texts):
    with open(VOCABULARY, encoding="utf-8") as f:
        definition = f.read()
    texts = [*texts, "Don't. <|ENDOFTEXT|> <|endoftext|>", "Don't.Stop, I'LL go!"]
    ids, at = ids_of(pa.array(texts, pa.string()), _memory(definition), lower=True)
    whole = Tokenizer.from_str(definition).encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:], strict=True)] == [w.ids for w in whole]


def test_documents_come_back_from_their_sequences(spark):
    texts = ["word " * n for n in (0, 1, 7, 7, 7, 4095, 4096, 9000)] + [None, "", "<|endoftext|> Two  words", "x" * 30_000]
    rows = [(i, t, i) for i, t in enumerate(texts)] + [(2, texts[2], 0)]
    got = pack_documents(spark.createDataFrame(rows, "doc_id long, text string, length long").repartition(4), VOCABULARY).collect()
    tokenizer = Tokenizer.from_file(VOCABULARY)
    ids = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, END_ID], "<u4") for i, t in enumerate(texts)}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length]) and r.doc_tokens == len(ids[r.doc_id])
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, places in pieces.items():
        assert sum(n for _, n in places) == len(ids[i]) * (2 if i == 2 else 1)
    for places in sequences.values():
        places = sorted(places)
        assert [o for o, _ in places] == np.cumsum([0, *(n for _, n in places[:-1])]).tolist() and sum(places[-1]) <= 4096
    empty = pack_documents(spark.createDataFrame([], "doc_id long, text string"), VOCABULARY)
    assert empty.columns == COLUMNS and empty.count() == 0
