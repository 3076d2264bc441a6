import random
import re

import pytest

from footfall.llm.contamination import covered_words, find_passages
from tests.llm.rows import ODD, documents, words


def split(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force(text, items, length):
    own, spans, ids = split(text), set(), set()
    for item_id, item in items:
        item = split(item)
        windows = {tuple(item[k : k + length]) for k in range(max(1, len(item) - length + 1))} if item else ()
        for window in windows:
            places = [k for k in range(len(own) - len(window) + 1) if tuple(own[k : k + len(window)]) == window]
            spans |= {(k, k + len(window)) for k in places}
            ids |= {item_id} if places and item_id is not None else set()
    return len(own), sorted(spans), ids


def check(spark, texts, items, length=10):
    table = spark.createDataFrame([(k, t, "x", "x") for k, t in items], "item_id long, text string, window string, doc_id string")
    rows = find_passages(documents(spark, texts), table, length).withColumn("n_hit", covered_words("spans")).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for row in rows:
        n_words, spans, ids = brute_force(texts[row.doc_id], items, length)
        assert (row.n_words, [tuple(s) for s in row.spans]) == (n_words, spans)
        assert set(row["items"]) == ids and len(row["items"]) == len(ids)
        assert row.n_hit == len({k for start, end in spans for k in range(start, end)})
    return rows


def test_passages_equal_those_of_all_pairs(spark):
    rng = random.Random(8)
    items = [(k, " ".join(words(rng.randint(1, 30), k))) for k in range(40)]
    items += [(40, "a b a b a b a b a b a b a b"), (41, items[3][1].upper()), (3, "another, text; of the same id and more words than ten"), (None, items[5][1]), (43, None), (44, "?!")]
    texts = []
    for k in range(400):
        own = words(rng.randint(0, 60), 1_000 + k)
        for _ in range(rng.randint(0, 3)):
            part = (rng.choice(items)[1] or "").split()
            low = rng.randint(0, len(part))
            at = rng.randint(0, len(own))
            own[at:at] = part[low : low + rng.randint(0, 30)]
        texts.append(rng.choice((" ", ", ", "\n")).join(own))
    texts += ["a b " * 30, items[0][1], items[0][1] + " and", None]
    rows = check(spark, texts, items)
    assert 100 < sum(bool(r.spans) for r in rows) < len(texts)
    check(spark, texts[:50], items[:9], length=5)


def test_odd_rows(spark):
    items = [(k, t) for k, t in enumerate(ODD) if t is None or len(t) < 2_000]
    short = [t if t is None or len(t) < 20_000 else t[:2_000] for t in ODD]
    check(spark, short, items)
    check(spark, short, [])
    assert find_passages(documents(spark, ["a"]).limit(0), documents(spark, ["a"]).selectExpr("doc_id as item_id", "text")).count() == 0
    with pytest.raises(ValueError, match="4 words or more"):
        find_passages(None, None, 3)


def test_long_text_and_repeated_ids(spark):
    item = " ".join(words(25, 2))
    texts = [" ".join(words(300_000, 3)) + " " + item, item, item]
    table = documents(spark, texts).selectExpr("cast(null as long) as doc_id", "text")
    found = find_passages(table, documents(spark, [item]).selectExpr("doc_id as item_id", "text")).collect()
    assert sorted((r.n_words, len(r.spans)) for r in found) == [(25, 16), (25, 16), (300_025, 16)]
