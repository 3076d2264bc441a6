"""Small corpora for the tests; every text is made up."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, size string, node string, token string"


def documents(spark, texts, lang=None, source=None):
    """Documents 0, 1, ... with the texts, and with columns whose names the operators use themselves."""
    rows = [(k, text, lang(k) if lang else "en", source(k) if source else "web", "x", "x", "x") for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def words(count, seed, letters="abcdefgh"):
    rng = random.Random(seed)
    return ["".join(rng.choice(letters) for _ in range(rng.randint(2, 9))) for _ in range(count)]


#: Null, empty, blank, one word, odd white space, other scripts, repeated and very long texts.
ODD = [
    None, "", " \n\t ", "word", "two  words\r\n", "a b c", "\x1c x\x00y z   end", "日本語 テスト 123 ÉCOLE ß ı İ", "🙂 🙂 🙂",
    "same text here again", "same text here again", "Same Text here AGAIN", " ".join(words(40_000, 1)), "x" * 3_000, "a " * 5_000, "1,234.5 it's we'll ''s  ,, .",
]
