"""Leaks, licenses and mixtures against direct computations over small invented rows."""

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from profitloom.llm.benchmark_leaks import find_leaks, without_leaks
from profitloom.llm.license_scan import scan_licenses
from profitloom.llm.mixture import BLOCK_WORDS, CIRCLE, STEP, golden_point, mix_sources, mixed_documents


def runs(text):
    words = re.findall("[^\x20\x09-\x0d]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_leaks_against_all_pairs(spark):
    r = random.Random(2)
    say = lambda n: " ".join(r.choice("abcdefghij") + str(r.randrange(30)) for _ in range(n))
    items = [(i, say(r.randint(5, 60))) for i in range(12)] + [(20, "too short"), (21, None), (22, ""), (None, say(9))]
    docs = [(i, say(r.randint(0, 3000)) + " " + items[i % 13][1].upper() + " " + say(9)) for i in range(30)]
    for i in range(30, 60):
        words = items[i % 12][1].split()
        words[r.randrange(len(words))] = "edit"
        docs.append((i, say(40) + "\n" + " ".join(words)))
    docs += [(60, None), (61, ""), (62, "TOO  short"), (None, items[0][1]), (0, docs[0][1]), (63, say(2000))]
    want = {(d, i) for d, text in docs for i, item in items if runs(item) and 100 * len(runs(item) & runs(text)) >= 80 * len(runs(item))}
    frames = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, item_id int"), spark.createDataFrame(items, "item_id long, text string")
    got = [(x.doc_id, x.item_id) for x in find_leaks(*frames).collect()]
    assert set(got) == want and len(got) == len(want)
    clean = sorted((x.doc_id for x in without_leaks(*frames).collect()), key=str)
    assert clean == sorted((d for d, _ in docs if d not in {w for w, _ in want}), key=str)
    assert find_leaks(frames[0].limit(0), frames[1]).count() == find_leaks(frames[0], frames[1].limit(0)).count() == 0


def test_leaks_do_not_shuffle_documents(spark):
    """The few candidates come to the documents even where Spark itself would broadcast nothing."""
    docs = spark.range(40).selectExpr("id AS doc_id", "concat('one two three four five six ', id) AS text")
    items = spark.createDataFrame([(1, "one two three four five six")], "item_id long, text string")
    names = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {k: spark.conf.get(k, None) for k in names}
    try:
        for k in names:
            spark.conf.set(k, "-1")
        found = find_leaks(docs, items)
        assert found.count() == 40
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_licenses(spark):
    r = random.Random(4)
    say = lambda n: " ".join(r.choice("abcdefgh") + str(r.randrange(50)) for _ in range(n))
    lines = {"MIT": "Released under the MIT License.", "Apache-2.0": "licensed under the apache license version 2.0", "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0."}
    docs = [(i, f"{say(i)}\n{line} {say(i % 7)}", name) for i, (name, line) in enumerate(list(lines.items()) * 60)]
    docs += [(900, None, None), (901, "", None), (902, say(500), None), (903, "the MIT License", None), (None, lines["MIT"], "MIT")]
    got = scan_licenses(spark.createDataFrame(docs, "doc_id long, text string, license string")).collect()
    assert sorted(((x.doc_id, x.license) for x in got), key=str) == sorted(((d, n) for d, _, n in docs if n), key=str)


def test_sibling_licenses_and_identifier_lines(spark):
    gnu = "redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version. More"
    docs = [(1, gnu.format("Affero ")), (2, gnu.format("")), (3, gnu.format("Affero ") + "\n" + gnu.format("")), (4, "// SPDX-License-Identifier: MIT\nint x;"),
            (5, "# SPDX-License-Identifier: (GPL-2.0-or-later WITH Classpath-exception-2.0) OR EPL-2.0 */"), (6, "Licensed under CC BY-ND 4.0.")]
    got = sorted((x.doc_id, x.license) for x in scan_licenses(spark.createDataFrame(docs, "doc_id long, text string")).collect())
    assert got == [(1, "AGPL-3.0"), (2, "GPL-3.0"), (3, "AGPL-3.0"), (3, "GPL-3.0"), (4, "MIT"), (5, "EPL-2.0"), (5, "GPL-2.0"), (6, "CC-BY-ND-4.0")]


def fair_targets(sizes):
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, (s or "").encode())))}
    left, full = 1.5 * sum(sizes.values()), {}
    while True:
        level = left / max(1, sum(weights[s] for s in sizes if s not in full))
        over = [s for s in sizes if s not in full and level * weights[s] > 2 * sizes[s]]
        if not over:
            return {s: full.get(s, level * weights[s]) for s in sizes}
        for s in over:
            full[s] = 2 * sizes[s]
            left -= full[s]


def test_mixture(spark):
    r = random.Random(6)
    names = ["b", "a", "", "ü", "Z", None, "big"]
    docs = [(i, " ".join("w" * r.randint(1, 3) for _ in range(r.randint(0, 900))), r.choice(names[:6]) if i % 3 else "big") for i in range(240)]
    docs += [(900, None, "a"), (901, "one", "tiny"), (902, "", "none"), (5, docs[5][1], docs[5][2]), (None, "no id", None), (900, None, "a")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string")
    rows = mix_sources(frame).collect()
    assert len(rows) == len(docs)
    sizes, taken = {}, {}
    for _, text, source in docs:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    targets = fair_targets(sizes)
    assert sorted({(x.source_size, round(x.target, 6)) for x in rows}) == sorted({(sizes[s], round(t, 6)) for s, t in targets.items()})
    for x in rows:
        assert 0 <= x.taken <= 2 * x.size
        taken[x.source_size, round(x.target, 6)] = taken.get((x.source_size, round(x.target, 6)), 0) + x.taken
    for (_, target), n in taken.items():
        assert n == pytest.approx(target, abs=1)
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(frame).collect()))
    assert mix_sources(frame.limit(0)).count() == 0
    mixed = mixed_documents(frame)
    assert mixed.columns == frame.columns
    assert math.isclose(sum(len(x.text.split()) for x in mixed.collect()), 1.5 * sum(sizes.values()), rel_tol=0.05) and BLOCK_WORDS > 0


def test_golden_points_stay_exact_and_even_far_out(spark):
    for begin in (0, 10**11, 2**40 - 3000):
        slots = spark.range(begin, begin + 3000)
        points = [r.p for r in slots.orderBy("id").select(golden_point(F.col("id")).alias("p")).collect()]
        assert points == [(begin + k) * STEP % CIRCLE / CIRCLE for k in range(3000)]
        around = sorted(points)
        assert max(b - a for a, b in zip(around, [*around[1:], around[0] + 1], strict=True)) < 1.9 / 3000
