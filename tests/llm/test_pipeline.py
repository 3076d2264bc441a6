import corpus_pipeline
from tests.llm.rows import words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, rows):
    return spark.createDataFrame([(doc_id, text, "en", "web", len(text)) for doc_id, text in rows], SCHEMA)


def ids_and_texts(docs):
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)


def test_null_and_repeated_ids_in_every_stage(spark):
    # 40 lines a text, so that anything which pairs the rows of an id line by line would never end
    long, other, third, fourth = ("\n".join(" ".join(words(25, 100 * k + n)) for n in range(40)) for k in range(4))
    rows = [(1, long), (1, long), (1, other), (None, third), (None, fourth)]
    docs = table(spark, rows)
    expected = sorted(rows, key=str)
    assert ids_and_texts(corpus_pipeline.keep_known_languages(spark, docs, "")) == expected
    assert ids_and_texts(corpus_pipeline.delete_repeated_lines(spark, docs, "")) == expected
    # of the two equal rows one stays
    once = sorted(rows[1:], key=str)
    assert ids_and_texts(corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")) == once
    # one source gets 1.5 times its words, so each row comes once or twice
    mixed = ids_and_texts(corpus_pipeline.mix_sources(spark, docs, ""))
    assert set(mixed) == set(rows) and 7 <= len(mixed) <= 8
    assert all(mixed.count(row) <= 2 * rows.count(row) for row in rows)


def test_rows_without_an_id_come_last(spark):
    text = " ".join(words(30, 7))
    docs = table(spark, [(None, text), (5, text), (3, text)])
    assert ids_and_texts(corpus_pipeline.delete_repeated_lines(spark, docs, "")) == [(3, text)]
    assert ids_and_texts(corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")) == [(3, text)]


def test_near_duplicates_share_four_fifths_of_their_runs_of_five_words(spark):
    text = words(104, 11, "abcdefghijklmnopqrstuvwxyz")
    # 100 runs of five words in common, of 120 and of 130 altogether
    near, far = (" ".join(text + words(more, 12 + more, "0123456789")) for more in (20, 30))
    docs = table(spark, [(1, " ".join(text)), (2, near), (3, far)])
    assert ids_and_texts(corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")) == [(1, " ".join(text)), (3, far)]
