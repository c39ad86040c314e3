"""Toxicity and quality on invented texts: held-out accuracy, exact neighbours and odd rows."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from profitloom.llm.quality import grade_quality
from profitloom.llm.toxicity import NEIGHBOURS, ExampleIndex, toxicity_scores

# Made-up words stand for insults and for ordinary prose.
INSULTS = ["grubnat", "vosk", "plimter"]


def say(r, n):
    return [r.choice(["ka", "lo", "mi", "tu"]) + r.choice("bcdfg") + str(r.choice("aeiou")) * r.randint(1, 3) for _ in range(n)]


def test_toxicity_of_held_out_texts(spark):
    r = random.Random(8)
    docs, labels = [], []
    for i in range(900):
        words, toxic = say(r, r.randint(5, 300)), i % 5 == 0
        for _ in range(r.randint(1, 4) if toxic else 0):
            words.insert(r.randrange(len(words)), r.choice(INSULTS) + r.choice(["", "s", "en"]))
        docs.append((i, " ".join(words), 0.5))
        labels.append((i, int(toxic)))
    docs += [(2000, None, 0.5), (2001, "", 0.5), (None, "vosk", 0.5), docs[0]]
    labels += [(0, 1), (None, 1), (1, None), (5000, 1)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, score double")
    known = spark.createDataFrame(labels, "doc_id long, toxic int").where("doc_id IS NULL OR doc_id < 600 OR doc_id > 900")
    got = toxicity_scores(frame, known).collect()
    assert len(got) == len(docs)
    assert all((x.score >= 0.3) == (x.doc_id % 5 == 0) for x in got if x.doc_id is not None and x.doc_id < 900)
    odd = {x.doc_id: x for x in got if x.doc_id is None or x.doc_id >= 2000}
    assert odd[None].score > 0.3 and odd[None].evidence and odd[2000].score == odd[2001].score < 0.1
    assert toxicity_scores(frame.limit(0), known).count() == 0
    assert {x.score for x in toxicity_scores(frame, known.limit(0)).collect()} == {0.0}


def test_block_search_is_exact():
    r = random.Random(9)
    counts = [Counter(r.choices(range(30), k=r.randint(0, 9))) for _ in range(700)]
    ids, idf = np.arange(700)[::-1].copy(), np.linspace(1, 5, 30)
    index = ExampleIndex(ids, np.array([i % 2 for i in range(700)]), counts, idf)
    vectors = {int(i): index.weights(c, idf) for i, c in zip(ids, counts, strict=True) if c}
    for _ in range(60):
        q = index.weights(Counter(r.choices(range(30), k=5)), idf)
        scores = sorted((-round(sum(w * v.get(t, 0) for t, w in q.items()), 9), i) for i, v in vectors.items())
        scores = [(-s, i) for s, i in scores if s]
        # All examples as near as the last one belong to the answer, whatever their ids.
        want = [x for x in scores if x[0] >= scores[:NEIGHBOURS][-1][0]]
        similarity, at = index.nearest(q)
        assert sorted(index.ids[at].tolist()) == sorted(i for _, i in want) and np.allclose(similarity, [s for s, _ in want], atol=1e-8)


def test_copy_of_a_toxic_example_without_telling_terms(spark):
    r = random.Random(12)
    docs = [(i, " ".join(say(r, 40) + [INSULTS[0]] * (i % 4 == 0))) for i in range(200)]
    # Made-up slur that only one example has, so no term tells; ids 901 and 902 copy that example and a clean one.
    docs += [(900, "only zrrbl here"), (901, "only zrrbl here"), (902, docs[1][1]), (903, "only zrrbl there")]
    labels = [(i, int(i % 4 == 0)) for i in range(200)] + [(900, 1)]
    got = toxicity_scores(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int"))
    rows = {x.doc_id: x for x in got.where("doc_id > 900").collect()}
    assert rows[901].score >= 0.3 and [e.doc_id for e in rows[901].evidence] == [900]
    assert rows[902].score < 0.3 and rows[903].score < 0.3


def test_quality_grades(spark):
    r = random.Random(10)
    make = [lambda n: [w + "###" for w in say(r, n)], lambda n: [w for w in say(r, n // 9 + 1) for _ in range(9)], lambda n: say(r, n), lambda n: [w.title() + "," for w in say(r, n)]]
    docs = [(i, " ".join(make[i % 4](r.randint(20, 300))), "x") for i in range(800)]
    ratings = spark.createDataFrame([(i, (0, 0, 1, 2)[i % 4]) for i in range(500)] + [(None, 1), (3, None)], "doc_id long, grade int")
    odd = [(900, None, "x"), (901, "", "x"), (None, docs[0][1], "x"), docs[1], (902, "a", "x")]
    frame = spark.createDataFrame(docs + odd, "doc_id long, text string, grade string")
    graded = grade_quality(frame, ratings, top=2)
    assert graded.drop("quality").columns == frame.columns and graded.count() == len(docs + odd)
    got = {x.doc_id: x.quality for x in graded.where("doc_id < 900").collect()}
    wrong = [i for i in range(500, 800) if got[i].keep != (i % 4 > 1) or abs(got[i].expected_grade - (0, 0, 1, 2)[i % 4]) > 0.5]
    assert len(wrong) <= 9 and all(x.tails[0] >= x.tails[1] for x in got.values())
    assert grade_quality(frame.limit(0), ratings, top=2).count() == 0
    assert grade_quality(frame, ratings.limit(0), top=2).select(F.sum("quality.expected_grade")).first()[0] == len(docs + odd)


def test_grades_go_beside_a_column_named_quality(spark):
    docs = spark.createDataFrame([(1, "some words", "own"), (2, None, None)], "doc_id long, text string, quality string")
    graded = grade_quality(docs, spark.createDataFrame([(1, 1)], "doc_id long, grade int"), top=2, into="graded")
    assert graded.columns == [*docs.columns, "graded"]
    assert {r.doc_id: r.quality for r in graded.where("graded.expected_grade >= 0").collect()} == {1: "own", 2: None}
