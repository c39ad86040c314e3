"""Repeated spans against a brute-force search of every 50-byte string."""

import hashlib
import random

import numpy as np
import pyarrow as pa

from profitloom.llm.repeated_spans import SPAN, remove_repeated_spans, run_names


def expected(rows):
    first = {}
    for doc, text in rows:
        data = (text or "").encode()
        for p in range(len(data) - SPAN + 1 if doc is not None else 0):
            first[data[p : p + SPAN]] = min(doc, first.get(data[p : p + SPAN], doc))
    out = []
    for doc, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - SPAN + 1 if doc is not None else 0):
            if first[data[p : p + SPAN]] < doc:
                gone[p : p + SPAN] = b"\1" * SPAN
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        out.append((doc, len(data), sum(gone), len([x for x in gone.split(b"\0") if x]), hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def test_against_brute_force(spark):
    r = random.Random(3)
    words = ["the", "an", "öre", "that", "is", "ble", "x"]
    say = lambda n: " ".join(r.choice(words) for _ in range(n))
    passage, long = say(30), say(400)
    rows = [(i, say(r.randint(0, 60)) + (passage[r.randint(0, 9) :] if i % 3 == 0 else "") + say(20)) for i in range(40)]
    edited = long.split(" ")
    for i in range(40, 60):
        edited[r.randrange(400)] = "edit"
        rows.append((i, " ".join(edited)))
    rows += [(60, "a" * 300), (61, "b" + "a" * 120), (61, "b" + "a" * 120), (62, None), (None, long), (63, ""), (64, "a" * 49), (65, "a" * 50), (-4, long), (66, rows[2][1])]
    docs = spark.createDataFrame([(*x, "clash") for x in rows], "doc_id long, text string, short string")
    got = sorted(map(tuple, remove_repeated_spans(docs).collect()), key=str)
    assert got == expected(rows)
    assert remove_repeated_spans(docs.limit(0)).count() == 0


def test_texts_longer_than_a_piece(spark, monkeypatch):
    import profitloom.llm.repeated_spans as module

    monkeypatch.setattr(module, "PIECE_BYTES", 256)
    r = random.Random(5)
    base = "".join(r.choice("abcdefgh ") for _ in range(3000))
    texts = [(1, base), (2, base[:700] + "Z" + base[700:]), (3, "q" + base[100:2000])]
    batch = pa.RecordBatch.from_arrays([pa.array([x[0] for x in texts]), pa.array([x[1] for x in texts])], ["doc_id", "text"])
    got = {}
    for data, at, i in module.pieces(batch.column("text")):
        row, start, end, _, _ = module.runs(data, at)
        got.setdefault(i, []).append((end - start).sum())
    assert [sum(x) for x in got.values()] == [len(t) - SPAN + 1 for _, t in texts]


def test_edges_of_a_passage_in_many_texts_stay_apart():
    n = 300_000
    passage = "".join(random.Random(6).choices("abcdefgh ", k=60))
    batch = pa.RecordBatch.from_arrays([pa.array(range(n)), pa.array([f"{i:08d}{passage}" for i in range(n)])], ["doc_id", "text"])
    names = pa.Table.from_batches(run_names(iter([batch])))
    _, first = np.unique(names["doc"].to_numpy(), return_index=True)
    edges = names.take(first).group_by(["short", "full"]).aggregate([])
    assert edges.num_rows == n
