import random

from footfall.llm.periodic import periodic_runs
from tests.llm.rows import ODD, documents


def brute_force(words, least=6):
    runs = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least, 4 * period):
                part = words[start : start + length]
                if not any(part[q:] == part[:-q] for q in range(1, period)):
                    runs.append((start, length, period))
            start = end + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def check(rows, texts):
    assert len(rows) == len(texts)
    for row in rows:
        words = [w.decode() for w in (texts[row.doc_id] or "").encode().split()]
        runs = brute_force(words)
        assert [tuple(r) for r in row.runs] == runs, texts[row.doc_id][:200]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.n_words == len(words) and row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_runs_equal_those_of_all_periods(spark):
    rng = random.Random(5)
    texts = []
    for _ in range(1_500):
        parts = []
        for _ in range(rng.randint(1, 4)):
            unit = [rng.choice("abcdefgh"[: rng.choice((1, 2, 3, 8))]) for _ in range(rng.randint(1, 33))]
            parts += (unit * 9)[: rng.randint(1, 9 * len(unit))]
        texts.append(" ".join(parts))
    assert sum(bool(brute_force(t.split())) for t in texts) > 1_000
    check(periodic_runs(documents(spark, texts)).collect(), texts)


def test_long_periods_and_nested_runs(spark):
    rng = random.Random(6)
    unit = [f"w{rng.randint(0, 10**6)}" for _ in range(700)] + ["x"] * 40 + ["y", "z"] * 30
    texts = [" ".join(unit * 4), " ".join(unit * 3), " ".join(["a"] + unit * 4 + unit[:100] + ["b"])]
    rows = {r.doc_id: r for r in periodic_runs(documents(spark, texts)).collect()}
    assert [800 in {run.period for run in rows[k].runs} for k in range(3)] == [True, False, True]
    assert max(rows[2].runs, key=lambda r: r.length).asDict() == {"start": 1, "length": 3_300, "period": 800}
    assert len(rows[0].runs) == 9 and len(rows[0].collapsed.split()) == 700 + 1 + 2


def test_odd_rows(spark):
    short = [t if t is None or len(t) < 20_000 else t[:2_000] for t in ODD]
    check(periodic_runs(documents(spark, short)).collect(), short)
    [row] = periodic_runs(documents(spark, ["la " * 1_000_000])).collect()
    assert [tuple(r) for r in row.runs] == [(0, 1_000_000, 1)] and row.collapsed == "la"
    assert periodic_runs(documents(spark, ["a"]).limit(0)).count() == 0
    same_id = documents(spark, ["b " * 7, "c d"]).selectExpr("cast(null as long) as doc_id", "text")
    assert sorted(len(r.runs) for r in periodic_runs(same_id).collect()) == [0, 1]
