import random

import numpy as np

from footfall.llm.mixing import mix_sources
from footfall.llm.neighbours import chi_square_quantile, nearest_neighbours
from tests.llm.rows import ODD, documents, words

NAN, INF = float("nan"), float("inf")


def targets(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[k % 3] for k, s in enumerate(names)}
    total, found = share * sum(sizes.values()), {}
    while True:
        free = [s for s in names if s not in found]
        left = total - sum(found.values())
        given = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = [s for s in free if given[s] > most * sizes[s]]
        if not over:
            return found | given
        found |= {s: most * sizes[s] for s in over}


def test_mix_meets_its_targets(spark):
    rng = random.Random(4)
    names = ["b", "a", None, "é", "Z", "tiny"]
    source = [rng.choice(names[:1] * 6 + names) for _ in range(2_000)]
    texts = [" ".join(words(rng.randint(0, 60), k)) for k in range(2_000)]
    docs = documents(spark, texts, source=lambda k: source[k])
    rows = mix_sources(docs).collect()
    assert sorted(r.doc_id for r in rows) == list(range(2_000))
    sizes = {s: sum(len(t.split()) for t, x in zip(texts, source) if x == s) for s in set(source)}
    expected = targets(sizes)
    for name in set(source):
        own = [r for r in rows if source[r.doc_id] == name]
        assert all(abs(r.target - expected[name]) < 1e-6 * expected[name] and r.source_size == sizes[name] for r in own)
        assert abs(sum(r.taken for r in own) - expected[name]) <= 60
    assert all(r.size == len(texts[r.doc_id].split()) and r.taken == r.copies * r.size <= 2 * r.size for r in rows)
    assert sorted(rows) == sorted(mix_sources(docs.repartition(5)).collect())


def test_mix_of_odd_rows(spark):
    rows = mix_sources(documents(spark, ODD)).collect()
    assert len(rows) == len(ODD) and all(r.taken <= 2 * r.size for r in rows)
    assert mix_sources(documents(spark, ODD).limit(0)).count() == 0
    assert [r.taken for r in mix_sources(documents(spark, [None, ""])).collect()] == [0, 0]


def test_neighbours_against_all_pairs(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3_000, 24)) + rng.normal(size=(10, 24))[rng.integers(0, 10, 3_000)]
    rows = [(k, v.tolist(), "x") for k, v in enumerate(vectors)]
    odd = [(5_000, None, "x"), (5_020, [0.0] * 24, "x"), (5_040, [NAN] * 24, "x"), (5_060, [INF] * 24, "x"), (5_080, [1.0], "x"), (5_100, [None] * 24, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score string")
    found = {}
    for r in nearest_neighbours(table, table.where("vec_id % 50 = 0")).collect():
        found.setdefault(r.query_id, {})[r.rank] = r
    hits = 0
    assert sorted(found) == list(range(0, 3_000, 50))
    for query, ranks in found.items():
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        best = set(np.argsort(-scores)[:20].tolist())
        assert sorted(ranks) == list(range(1, 21))
        assert all(abs(r.score - scores[r.vec_id]) < 1e-9 for r in ranks.values())
        assert [ranks[k].score for k in range(1, 21)] == sorted((r.score for r in ranks.values()), reverse=True)
        hits += len(best & {r.vec_id for r in ranks.values()})
    assert hits / (20 * len(found)) >= 0.9
    assert nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_few_vectors_and_ties(spark):
    table = spark.createDataFrame([(k, [1.0, 0.5]) for k in (4, 2, 9)], "vec_id long, embedding array<float>")
    rows = sorted(nearest_neighbours(table, table.where("vec_id = 4")).collect())
    assert [(r.query_id, r["rank"], r.vec_id) for r in rows] == [(4, 1, 2), (4, 2, 9)]


def test_chi_square_quantile():
    assert abs(chi_square_quantile(0.95, 8) - 15.5073) < 1e-3
