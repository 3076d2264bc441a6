import hashlib
import json
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from footfall.llm import bpe, language, licenses, repetition, token_files
from footfall.llm.chat import format_turns, read_back
from tests.llm.rows import ODD, documents, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(data):
    return hashlib.sha256(data).hexdigest()


def test_byte_bpe_equals_the_library(spark):
    path = bpe.ranks_path()
    texts = [*ODD, "a  b", " lead", "trail ", "a \n b  \n\n c d", "<|endoftext|> 'twas"]
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=bpe.codec(path).ranks, special_tokens={})
    found = {r.doc_id: tuple(r)[1:] for r in bpe.round_trip(documents(spark, texts), path).collect()}
    for k, text in enumerate(texts):
        ids = library.encode_ordinary(text or "")
        assert found[k] == (len(ids), sha(" ".join(map(str, ids)).encode()), sha((text or "").encode()))
    assert bpe.round_trip(documents(spark, []).limit(0), path).count() == 0


def test_very_long_words_equal_the_library():
    codec = bpe.codec(bpe.ranks_path())
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    tokens = ["tion", "ing", "the", "er", "aaa", "ther", "entially", "ness"]
    texts = ["".join(words(20_000, 3, "etaoinshrdlu")), "x" * 100_001, "=" * 999, "-" * 4_000, "aab" * 3_000, "語テスト日" * 500, "".join(map(tokens.__getitem__, np.random.default_rng(1).integers(0, 8, 3_000)))]
    texts += ["".join(words(size, size, "abé")) for size in range(15, 60)]
    ids, counts = codec.encode(texts)
    expected = [library.encode_ordinary(text) for text in texts]
    assert counts.tolist() == [len(own) for own in expected]
    assert ids.tolist() == [token for own in expected for token in own]


def test_token_files_hold_what_the_library_encodes(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    library, start = Tokenizer.from_file(path), 0
    for name, texts in (("few", ODD), ("none", [])):
        docs = documents(spark, texts) if texts else documents(spark, ODD).limit(0)
        dictionary = token_files.write_token_files(docs, path, str(tmp_path / name))
        found = {r.doc_id: tuple(r)[1:] for r in token_files.read_token_files(spark, str(tmp_path / name), dictionary).collect()}
        assert len(found) == len(texts)
        for k, text in enumerate(texts):
            ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
            assert found[k] == (start, len(ids), zlib.crc32(ids.tobytes()))
            start += len(ids)


def test_shard_refuses_another_dictionary():
    data = token_files.pack_shard([1, None], [np.array([5, 70_000]), np.array([2])], b"")
    assert token_files.Shard(data, b"").document(0).tolist() == [5, 70_000]
    with pytest.raises(ValueError):
        token_files.Shard(data, b"other")


def test_repetition_measures(spark):
    run = " ".join(words(12, 3))
    texts = [*ODD, f"{run} middle {run}", f"{run}\n{run}\nrest # of | it\n\n", " ".join(words(300, 8))]
    found = {r.doc_id: r for r in repetition.repetition_rules(documents(spark, texts)).collect()}
    for k, text in enumerate(texts):
        text = text or ""
        tokens = WORD.findall(text)
        windows = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
        counts = Counter(windows)
        covered = {i + j for i, w in enumerate(windows) if counts[w] > 1 for j in range(8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        r = found[k]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(tokens), sum(map(len, tokens)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(tokens) < 20 or 100 * len(covered) > 30 * len(tokens))
        assert not (r.base_failed and r.kept)
    assert found[len(texts) - 1].kept
    assert repetition.repetition_rules(documents(spark, []).limit(0)).count() == 0


def test_license_phrases_and_finds(spark):
    texts = [
        *ODD,
        "Released under the MIT License. See cc-by, then Apache\n-- License!",
        "SPDX-License-Identifier: GPL-3.0 and the GNU Lesser General Public License, version 2.1",
        "Licensed under CC BY-NC 4.0.",
        "permit licenses, mice by cc",
    ]
    found = {r.doc_id: r for r in licenses.scan_licenses(documents(spark, texts)).collect()}
    a, b, c, d = (found[len(ODD) + k] for k in range(4))
    assert (a.n_base, a.first_word, a.last_word, a.base_labels) == (3, 3, 9, "apache,cc-by,mit")
    assert b.labels == "gpl,lgpl" and b.base_labels == "" and b.score == 1.0
    assert c.base_labels == "cc-by" and "cc-by-nc" in c.labels.split(",")
    assert d.n_base == 0 and d.labels == "" and d.first_word is None
    assert all(found[k].n_base == 0 and found[k].score == 0 for k in range(len(ODD)))
    assert len(licenses.rules()) > 200


def test_contained_finds_are_dropped():
    finds = licenses.scan("licensed under the apache license, version 2.0; mit license")
    assert [(f.label, f.priority) for f in finds] == [("apache", 1), ("mit", len(licenses.PHRASINGS) - 1)]


def test_abbreviations_with_other_meanings():
    texts = {"the epl season began": set(), "bsd unix 4.3 and mpl plots": set(), "license: bsd": {"bsd"}, "released under epl 2.0, a free license": {"epl"}}
    assert {text: {f.label for f in licenses.scan(text)} for text in texts} == texts


def test_overlapping_finds_equal_a_comparison_of_all_pairs():
    rng = np.random.default_rng(2)
    for _ in range(300):
        spans = [(int(a), int(a + n), str(label), int(p)) for a, n, label, p in zip(*(rng.integers(0, k, 12) for k in (12, 9, 3, 4)), strict=True)]
        found = [licenses.Find(*span, 1.0) for span in set(spans)]
        kept = []
        for find in sorted(found, key=lambda f: (f.priority, f.start - f.end, f.start, f.label)):
            if not any(k.start <= find.start and find.end <= k.end for k in kept):
                kept.append(find)
        assert licenses.uncontained(found) == sorted(kept, key=lambda f: (f.start, f.end, f.label))


def test_base_phrases_equal_a_count_of_words():
    for seed in range(20):
        rng = np.random.default_rng(seed)
        tokens = [b"mit", b"license", b"apache", b"cc", b"by", b"gnu general public license", b"x"]
        found = b" ".join(tokens[k] for k in rng.integers(0, len(tokens), 200)).split()
        expected = sorted(
            (at, label)
            for phrase, label in licenses.BASE_PHRASES.items()
            for at in range(len(found))
            if found[at : at + len(phrase.split())] == phrase.encode().split()
        )
        assert licenses.phrase_places(found) == expected


def test_many_mentions_of_licenses():
    mentions = ["the mit license and the apache license, version 2.0"] * 50_000
    text = "; ".join(mentions)
    assert len(licenses.scan(text)) == 100_000
    assert len(licenses.phrase_places(text.encode().translate(licenses.WORD_BYTES).split())) == 100_000


def test_licenses_without_their_name_in_one_line():
    texts = {
        "redistribution and use in source and binary forms, with or\n  without modification, are permitted provided that": {"bsd"},
        "permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files": {"mit"},
        "// spdx-license-identifier: mit": {"mit"},
        "# spdx-license-identifier: (apache-2.0 or mit) and gpl-2.0-or-later\nisc": {"apache", "mit", "gpl"},
        "the mozilla public\nlicense": {"mpl"},
        "gnu lesser\n  general public\tlicense": {"lgpl"},
        "terms: wtfpl": {"wtfpl"},
        "a permission to use the forms, mit freude": set(),
    }
    assert {text: {f.label for f in licenses.scan(text)} for text in texts} == texts


def test_language_of_held_out_texts(spark):
    letters = {"aa": "abcdef", "bb": "cdefgh", "cc": "éüabñ"}
    names = list(letters)
    texts = [" ".join(words(40, k, letters[names[k % 3]])) for k in range(120)]
    docs = documents(spark, texts, lang=lambda k: names[k % 3])
    trees = language.train(docs.where("doc_id < 90"))
    found = {r.doc_id: r for r in language.identify(docs, trees).collect()}
    assert sum(found[k].lang_pred == names[k % 3] for k in range(90, 120)) >= 28
    odd = {r.doc_id: r for r in language.identify(documents(spark, ODD), trees).collect()}
    assert [k for k, r in odd.items() if r.lang_pred == "und"] == [0, 1, 2, 8]
    assert all(0 <= r.score <= 1 for r in odd.values())
    assert language.train(docs.where("false")) is None
    assert language.identify(docs, None).first().lang_pred == "und"


def test_code_lengths_follow_the_escapes():
    """After 'ab' training, every entry of the flattened table equals the recursive definition."""
    text = b"\n\n\n" + b"abracadabra abra"
    grams = Counter(text[i : i + 4] for i in range(len(text) - 3))
    trees = language.ContextTrees(["x"], np.array([int.from_bytes(g, "big") for g in grams]), np.zeros(len(grams), int), np.array(list(grams.values())))

    def bits(context, symbol):
        after = Counter()
        for gram, count in grams.items():
            if gram[:3].endswith(context):
                after[gram[3]] += count
        shorter = bits(context[1:], symbol) if context else 8.0
        if not after:
            return shorter
        total, kinds = sum(after.values()), len(after)
        return np.log2((total + kinds) / after[symbol]) if symbol in after else np.log2((total + kinds) / kinds) + shorter

    probe = b"abra cadz!ab\xc3"
    padded = b"\n\n\n" + probe
    expected = sum(bits(padded[i : i + 3], padded[i + 3]) for i in range(len(probe)))
    assert trees.code_lengths(probe)[0] == pytest.approx(expected, rel=1e-5)


def test_chat_round_trip(spark):
    # made-up turns, some with markers of the template and of other formats
    marked = "</s>[INST] ok [/INST] <|end|>\n<|start|>user<|text|> <\\|end|> <\\/s>"
    turns = [(1, 0, "user", marked), (1, 1, "assistant", marked), (1, 1, "assistant", "tie"), (2, 5, None, None), (2, None, "assistant", "x\n"), (3, 0, "system", "s"), (3, 1, "user", ""), (3, 2, "assistant", "é")]
    rows = spark.createDataFrame([(*t, json.dumps(t)) for t in turns], "conv_id long, turn long, role string, text string, position string")
    formatted = format_turns(rows)
    for row in formatted.collect():
        body = row.segments[1].text
        assert not any(marker in body for marker in ("<|end|>", "<|start|>", "</s>", "[INST]"))
    found = {r.conv_id: r for r in read_back(formatted).collect()}
    for conv in (1, 2, 3):
        own = sorted((t[1] if t[1] is not None else -1, t[2] or "", t[3] or "") for t in turns if t[0] == conv)
        learned = "".join(text for _, role, text in own if role == "assistant")
        assert found[conv].n_turns == len(own)
        assert found[conv].turns_sha256 == sha("".join(f"{role}\n{text}\n" for _, role, text in own).encode())
        assert (found[conv].loss_chars, found[conv].loss_sha256) == (len(learned), sha(learned.encode()))
    assert found[3].in_order and not found[1].in_order and not found[2].in_order
    assert read_back(format_turns(rows.limit(0))).count() == 0
