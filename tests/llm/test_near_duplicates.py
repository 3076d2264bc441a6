import random

from footfall.llm.components import connected_components
from footfall.llm.line_dedup import delete_repeated_lines
from footfall.llm.ngram_join import near_duplicate_groups
from tests.llm.rows import ODD, documents, words


def shingles(text, length=4):
    found = (text or "").lower() if (text or "").isascii() else "".join(c.lower() if c.isascii() else c for c in text)
    found = [w for w in found.encode().split()]
    return {tuple(found[i : i + length]) for i in range(max(1, len(found) - length + 1))} if found else set()


def expected_groups(texts, percent=85):
    sets, parent = [shingles(t) for t in texts], list(range(len(texts)))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, x in enumerate(sets):
        for j in range(i):
            if x and sets[j] and 100 * len(x & sets[j]) >= percent * len(x | sets[j]):
                a, b = sorted((find(i), find(j)))
                parent[b] = a
    return {i: (len(x), find(i)) for i, x in enumerate(sets)}


def edited(text, edits, rng):
    text = list(text)
    for at in rng.sample(range(len(text)), edits):
        text[at] = f"edit{rng.randrange(10**9)}"
    return text


def test_groups_equal_all_pairs(spark):
    rng, texts = random.Random(5), list(ODD)
    passage = words(30, 99)
    for base in range(6):
        original = words(rng.randint(60, 150), base)
        # copies on both sides of the limit, so that groups connect through some members only
        texts += [" ".join(edited(original, rng.randint(0, 4), rng)) for _ in range(12)]
    texts += [" ".join(passage + words(20, 200 + k)) for k in range(15)]
    rows = near_duplicate_groups(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == expected_groups(texts)


def test_no_documents(spark):
    assert near_duplicate_groups(documents(spark, []).limit(0)).count() == 0
    assert delete_repeated_lines(documents(spark, []).limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(10, 60)] + [(3, 3), (100, 90), (90, 100)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {k: 10 for k in range(10, 61)} | {90: 90, 100: 90}


def test_components_of_few_links_take_few_jobs(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(300)], "a long, b long")
    spark.sparkContext.setJobGroup("few links", "components of few links")
    try:
        assert {r.component for r in connected_components(links).collect()} == {0}
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("few links")) <= 8
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_components_of_many_links_are_found_in_passes(spark, monkeypatch):
    monkeypatch.setattr("footfall.llm.components.FEW_LINKS", 10)
    test_components_of_a_long_chain(spark)


def test_only_the_first_copy_of_a_run_stays(spark):
    long_line = " ".join(words(25, 1))
    short = [" ".join(words(8, k)) for k in range(2, 8)]
    texts = [
        "\n".join([short[0], long_line, *short[1:4], "end one"]),
        "\n".join(["start two", "", *short[1:4], short[0]]),
        long_line,
        "\n".join([short[0], "other", long_line, "", long_line, "last"]),
        None,
        "",
        "\n".join([short[0], short[4]]),
    ]
    found = {r.doc_id: (r.text, r.n_lines, r.n_deleted) for r in delete_repeated_lines(documents(spark, texts), 16).collect()}
    assert found[0] == (texts[0], 6, 0)
    # a run of three lines has enough words, a single one of them has not
    assert found[1] == ("\n".join(["start two", "", short[0]]), 5, 3)
    assert found[2] == ("", 1, 1)
    assert found[3] == ("\n".join([short[0], "other", "", "last"]), 5, 2)
    assert found[4] == (None, 0, 0) and found[5] == ("", 0, 0) and found[6] == (texts[6], 2, 0)


def lines_in_repeated_runs(texts, least):
    """Per text the numbers of its lines in runs of enough words that occur earlier, by trying every run."""
    seen, found = set(), []
    for text in texts:
        lines, gone = text.split("\n"), set()
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = tuple(lines[start:end])
                if run in seen and len(" ".join(run).split()) >= least:
                    gone |= set(range(start, end))
                seen.add(run)
        found.append(gone)
    return found


def test_repeated_runs_of_any_length_are_deleted_whole(spark):
    def run(*lengths):
        return [" ".join(words(n, 50 * n + k)) for k, n in enumerate(lengths)]

    runs = [run(8, 8, 8), run(4, 4, 4, 4, 4, 4, 4), run(60, 5, 12), run(9, 9), run(3, 30, 3)]
    texts = ["\n".join(lines) for lines in runs] + ["\n".join([f"before {k}", *lines, f"after {k}"]) for k, lines in enumerate(runs)]
    rng, pool = random.Random(3), run(*[2, 3, 5, 7, 11, 13])
    texts += ["\n".join(rng.choices(pool, k=rng.randint(1, 12))) for _ in range(60)]
    expected = lines_in_repeated_runs(texts, 20)
    assert [len(gone) for gone in expected[5:10]] == [3, 7, 3, 0, 3]
    found = {r.doc_id: r.text for r in delete_repeated_lines(documents(spark, texts)).collect()}
    assert found == {k: "\n".join(line for n, line in enumerate(text.split("\n")) if n not in expected[k]) for k, text in enumerate(texts)}
