"""Token files: exact round trips of the packing, and ids equal to the tokenizer's own."""

import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from profitloom.llm.token_files import Encoder, pack, token_files, unpack

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 50256), st.integers(0, 2**64 - 1)), max_size=900), max_size=4))
def test_packing_round_trip(rows):
    at = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int64)
    ids = np.array([x for r in rows for x in r], np.uint64)
    for row, (words, blocks) in zip(rows, pack(ids, at), strict=True):
        assert unpack(words, blocks).tolist() == row
        for a, b in ((0, 1), (len(row) // 3, len(row) // 2), (len(row) // 2, len(row))):
            assert unpack(words, blocks, a, b).tolist() == row[a:b]


def test_ranges_across_blocks():
    ids = np.random.default_rng(1).choice(np.array([5, 50000, 2**63], np.uint64), 5000)
    [(words, blocks)] = pack(ids, np.array([0, 5000]))
    for a in range(0, 5000, 97):
        assert (unpack(words, blocks, a, a + 301) == ids[a : a + 301]).all()


@settings(max_examples=150, deadline=None)
@given(st.text(st.one_of(st.sampled_from(" \n\t\r'sab,.!9é 　\x0b\x1c<|>"), st.characters(codec="utf-8")), max_size=60))
def test_remembered_pieces_give_the_tokenizers_ids(text):
    with open(VOCABULARY, encoding="utf-8") as f:
        encode = Encoder(f.read())
    assert encode([text])[0].tolist() == encode.tokenizer.encode(text, add_special_tokens=False).ids


def test_files_keep_order_and_odd_rows(spark):
    rows = [(5, "The end.", "x"), (None, "no id", "x"), (3, None, "x"), (4, "", "x"), (5, "A start", "x"), (9, "word  two\n\n <|endoftext|> " * 3000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string")
    tokenizer = Tokenizer.from_file(VOCABULARY)
    want, start = [], 0
    for doc, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want.append((doc, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    got = sorted(map(tuple, token_files(docs, VOCABULARY).collect()), key=lambda r: r[1])
    assert got == want
    assert token_files(docs.limit(0), VOCABULARY).count() == 0
