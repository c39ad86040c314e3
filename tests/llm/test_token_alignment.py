"""Alignment of two tokenizers against a plain count over whole texts."""

import hashlib
import os
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer, decoders

from profitloom.llm import token_alignment
from profitloom.llm.token_alignment import align_tokenizers, merged

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def brute_force(rows):
    a, b = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    found, counts = [], Counter()
    for doc, text in rows:
        links, groups = [], []
        if text and "▁" not in text:  # which the second tokenizer can't tell from a space
            whole = a.encode(" " + text, add_special_tokens=False)
            # Characters may be split into several tokens, so ends are counted in bytes.
            a_ids, a_ends = whole.ids, np.cumsum([len(token) for token in whole.tokens])
            pieces = b.encode(text, out_type=str)
            b_ids, b_ends = b.encode(text), np.cumsum([1 if p.startswith("<0x") and len(p) == 6 else len(p.replace("▁", " ").encode()) for p in pieces])
            i = j = 0
            for end in np.intersect1d(a_ends, b_ends):
                x, y = np.searchsorted(a_ends, end) + 1, np.searchsorted(b_ends, end) + 1
                groups.append(",".join(map(str, a_ids[i:x])) + "|" + ",".join(map(str, b_ids[j:y])))
                links.append((a_ids[x - 1], b_ids[y - 1]))
                i, j = x, y
            sizes = len(a_ids), len(b_ids)
        counts.update(links)
        found.append((doc, *(sizes if links else (0, 0)), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if links else ""))
    most = Counter()
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    return sorted((doc, x, y, len(l), len(l), sum(counts[p] == most[p[1]] for p in l), sum(counts[p] for p in l), sha) for doc, x, y, l, sha in found)


# Made-up texts with odd white space, characters of several bytes, and strings of special tokens.
TEXTS = [None, "", " ", "\n", "a", "  two  spaces\n\n next line\t tab ", "Ünïcödé 漢字 🙂 é", "x ▁ y", "<|endoftext|> and <s> </s> <0x41>",
         "    odd \x0b\x85 spaces", "\x00 zero", "plain words come again, plain words", "word " * 50_000, "y" * 20_000]


def test_equals_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "CHUNK_BYTES", 50)
    rows = [(i, t, "x") for i, t in enumerate(TEXTS * 2)] + [(3, "repeated id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, data string").repartition(3)
    got = align_tokenizers(docs, *FILES)
    assert sorted(map(tuple, got.collect())) == brute_force([r[:2] for r in rows])
    assert align_tokenizers(docs.limit(0), *FILES).count() == 0


def test_byte_vocabulary_is_read_in_full():
    aligner = token_alignment.Aligner(open(FILES[0], encoding="utf-8").read(), open(FILES[1], "rb").read())
    decode = decoders.ByteLevel().decode
    for entry, i in list(aligner.a.get_vocab(with_added_tokens=False).items())[::97]:
        assert aligner.a_bytes[i].decode(errors="replace") == decode([entry])


def test_merge_of_many_runs():
    rng = np.random.default_rng(3)
    runs, counts = [], Counter()
    for _ in range(40):
        pairs = np.unique(rng.integers(0, 9, 30, dtype=np.uint64) << np.uint64(32) | rng.integers(0, 9, 30, dtype=np.uint64))
        n = rng.integers(1, 5, len(pairs)).astype(np.uint64)
        runs.append((pairs, n))
        for p, c in zip(pairs.tolist(), n.tolist(), strict=True):
            counts[p] += c
    pairs, total, best = merged(runs)
    most = {p >> 32: max(n for q, n in counts.items() if q >> 32 == p >> 32) for p in counts}
    assert dict(zip(pairs.tolist(), total.tolist(), strict=True)) == counts and pairs.tolist() == sorted(counts)
    assert best.tolist() == [counts[p] == most[p >> 32] for p in pairs.tolist()]
