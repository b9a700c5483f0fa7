"""Text operators against plain brute-force versions, on small made-up rows with odd ones among them."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from serialcast.llm import (
    counts,
    crf,
    jobs,
    leaks,
    licenses,
    mixing,
    passages,
    quality,
    rans,
    repeated_lines,
    rules,
    similar,
    tokens,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# "score", "_text" and the like clash with names the operators use themselves.
SCHEMA = "doc_id long, text string, source string, score double, _text string, leaks string"


def _rows():
    """Made-up texts: random words, copies with and without small edits, blanks, NULLs and one long text."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(300)]
    sentence = lambda n: " ".join(rng.choices(vocabulary, k=n))
    texts = [sentence(rng.choice([1, 3, 4, 8, 40, 90])) for _ in range(60)]
    for k in range(40):
        words = rng.choice(texts[:60]).split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        texts.append((sentence(15) + "\n" if k % 3 == 0 else "") + " ".join(words))
    texts += [None, "", " \n\t ", "A b\x1cc\x0bd", "x. ..., it's <|endoftext|> <|ENDOFTEXT|> 12,5"]
    # Letters with an accent of their own character, some of which have no single character in upper case.
    texts += ["H\u0331amza, J\u030can. \u00c9TE\u0301 T\u0308 PLAIN. W\u030aA, I\u0307"]
    texts += ["word " * 3000 + sentence(3000)]
    return [(i, t, None if i % 17 == 0 else f"s{i % 3}", 0.0, "x", None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return _rows()


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _collected(df):
    return sorted(tuple(r) for r in df.collect())


def test_repeated_passages_go_from_later_documents(documents, rows):
    first, split = {}, {i: WORD.findall(t or "") for i, t, *_ in rows}
    for i, words in split.items():
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k : k + 13]), i)
    expected = []
    for i, words in split.items():
        gone = [False] * len(words)
        for k in range(len(words) - 12):
            if first[tuple(words[k : k + 13])] < i:
                gone[k : k + 13] = [True] * 13
        expected.append((i, len(words), sum(gone), " ".join(w for w, g in zip(words, gone, strict=True) if not g)))
    got = passages.remove_repeats(documents, block_words=200).select("doc_id", "n_words", "n_removed", "text")
    assert _collected(got) == sorted(expected)
    assert any(e[2] for e in expected)


def test_gaps_of_any_size_survive_packing():
    values = np.array([0, 254, 255, 256, 70_000, 1])
    assert passages.unpack_gaps(passages.pack_gaps(values)).tolist() == values.tolist()


def _groups(rows):
    sets = {}
    for i, text, *_ in rows:
        words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[i] = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 85 * len(sets[a] | sets[b]) and group[a] > group[b]:
                    group[a], changed = group[b], True
    return sorted((i, len(s), group[i]) for i, s in sets.items())


def test_similar_documents_form_groups(documents, rows):
    expected = _groups(rows)
    assert _collected(similar.similar_groups(documents)) == expected
    kept = similar.keep_first_of_similar(documents)
    assert kept.columns == documents.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [i for i, _, g in expected if i == g]


def test_corpus_keeps_one_of_texts_that_share_four_fifths_of_their_runs(spark):
    words = [f"w{k}" for k in range(51)]
    texts = [" ".join(words), " ".join([*words[:25], "other", *words[26:]]), " ".join(f"x{k}" for k in range(51))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()) == [0, 2]


def test_lines_repeated_up_to_one_word(spark):
    rng = random.Random(3)
    line = lambda: " ".join(rng.choices("abc", k=rng.randint(0, 7)))
    texts = [(i, "\n".join(line() for _ in range(rng.randint(0, 4)))) for i in range(60)] + [(90, None), (91, "")]
    lines = [(i, k, t.split()) for i, x in texts for k, t in enumerate([y for y in (x or "").split("\n") if y.split()])]

    def near(a, b):
        a, b = sorted((a, b), key=len)
        if len(a) < 4:
            return a == b
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
        return len(b) - len(a) == 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))

    expected = [
        (i, k, any(words == w for *_, w in lines[:n]))
        for n, (i, k, words) in enumerate(lines)
        if any(near(words, w) for *_, w in lines[:n])
    ]
    got = repeated_lines.repeated_lines(spark.createDataFrame(texts, "doc_id long, text string"))
    assert _collected(got) == sorted(expected)


def test_short_lines_repeat_only_equal_ones(spark):
    texts = ["Introduction\nSee below\nSummary\nSee above", "Contents\nSee below\nSee", "one two three four five\none two six four five"]
    got = repeated_lines.repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert _collected(got) == [(1, 1, True), (2, 1, False)]


def test_token_dataset_round_trip(spark, documents, rows, tmp_path):
    text = jobs.default_tokenizer()
    path = str(tmp_path / "tokens")
    tokens.write_tokens(documents, path, text, block_tokens=500)
    tokenizer, start, expected = Tokenizer.from_str(text), 0, []
    for i, t, *_ in rows:
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, tokens.END_ID]
        expected.append((i, start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())))
        start += len(ids)
    got = tokens.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids"))
    assert _collected(got) == expected


def test_accents_after_capitals_keep_their_ids(spark):
    texts = ["H\u0331amza and J\u030can.", "PLAIN W\u030aA. \u00c9TE\u0301"]
    tokenizer = Tokenizer.from_str(jobs.default_tokenizer())
    expected = [(i, [*tokenizer.encode(t, add_special_tokens=False).ids, tokens.END_ID]) for i, t in enumerate(texts)]
    got = tokens.tokenize(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), jobs.default_tokenizer())
    assert sorted((r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in got.collect()) == expected


@pytest.mark.parametrize("n", [0, 1, 70, 5000, 300_001])
def test_coded_ids_come_back_from_any_checkpoint(n):
    ids = np.minimum(np.random.default_rng(n).geometric(0.01, n) - 1, 900)
    frequencies = rans.scaled_frequencies(np.bincount(ids, minlength=901))
    block, tables = rans.encode(ids, frequencies), rans.decoding_tables(frequencies)
    assert rans.decode(block, tables).tolist() == ids.tolist()
    assert rans.decode(block, tables, n // 2, n // 2 + 9).tolist() == ids[n // 2 : n // 2 + 9].tolist()
    with pytest.raises(rans.CorruptBlock):
        rans.decode(block[:-1] + bytes([block[-1] ^ 1]), tables)


def test_mix_gives_each_source_its_target(documents, rows):
    sizes = documents.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    placed, mix = mixing.mix_sources(sizes, block_words=16)
    got = mixing.words_taken(placed, mix).collect()
    assert len(got) == len(rows)
    assert {r["doc_id"]: r["size"] for r in got} == {i: len(WORD.findall(t or "")) for i, t, *_ in rows}
    assert all(r["taken"] <= 3 * r["size"] for r in got)
    for source in {r["source"] for r in got}:
        own = [r for r in got if r["source"] == source]
        assert sum(r["taken"] for r in own) == round(own[0]["target"])
    assert abs(sum({r["source"]: r["target"] for r in got}.values()) - sum(r["size"] for r in got)) < 1e-6


def _distance(item, text):
    before = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        now = [i]
        for j, d in enumerate(text, 1):
            now.append(min(before[j - 1] + (c != d), before[j] + 1, now[-1] + 1))
        before = now
    return min(before)


def test_fewest_edits_equals_the_full_table():
    rng = random.Random(1)
    for _ in range(300):
        item, text = ("".join(rng.choices("abc", k=rng.randint(a, 15))) for a in (1, 0))
        assert leaks.fewest_edits(item, text) == _distance(item, text)


def test_leaks_are_found_with_small_edits(spark):
    item = "the quick brown fox jumps over the lazy dog while seven wizards watch from the old stone bridge"
    texts = [(1, f"intro {item} end"), (2, f"x {item.upper().replace('QUICK', 'QUICC')} y"), (3, item[:60]), (4, None), (5, "")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, leaks string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    assert _collected(leaks.find_leaks(docs, benchmark)) == [(1, 7, 0), (2, 7, 1)]
    kept = leaks.drop_leaking_documents(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [3, 4, 5]


def test_short_items_leak_only_as_whole_unchanged_words(spark):
    texts = ["So: who wrote  Hamlet?", "who wrote hamlets", "who wrote omelet?", "a cat", "concatenate", "who wrote hamlet"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "Who wrote Hamlet"), (2, "cat"), (3, " ")], "item_id long, text string")
    assert _collected(leaks.find_leaks(docs, benchmark)) == [(0, 1, 0), (3, 2, 0), (5, 1, 0)]
    assert leaks.find_leaks(docs, benchmark, short_items=False).isEmpty()
    assert leaks.drop_leaking_documents(docs, benchmark).count() == 3


def test_rules_count_like_plain_python(documents, rows):
    got = rules.judge_documents(documents, crf.LineModel.neutral(len(quality.FEATURES))).drop("kept", "content_share")
    expected = []
    for i, text, *_ in rows:
        text = text or ""
        words = WORD.findall(text)
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        often = {w for w in windows if windows.count(w) > 1} if len(windows) < 500 else None
        if often is None:
            seen = {}
            for w in windows:
                seen[w] = seen.get(w, 0) + 1
            often = {w for w, n in seen.items() if n > 1}
        inside = {k + j for k, w in enumerate(windows) if w in often for j in range(5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        failed = len(words) < 10 or 100 * len(inside) > 20 * len(words)
        symbols = sum(text.count(c) for c in "#*$%&|<>")
        expected.append((i, len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside), failed))
    assert _collected(got) == sorted(expected)


def test_quality_predicts_labels_left_out_of_the_fit(spark, mid_dir):
    scored = jobs.document_quality(spark, mid_dir).where("held_out")
    labels = spark.read.parquet(os.path.join(mid_dir, "labels.parquet"))
    right, total = scored.join(labels, "doc_id").agg(F.sum((F.col("predicted") == F.col("quality")).cast("int")), F.count("*")).first()
    assert total > 50 and right >= 0.95 * total


def test_best_labels_and_marginals_equal_enumeration():
    rng = np.random.default_rng(2)
    scores, move = rng.normal(size=5), rng.normal(size=(2, 2))
    paths = [[(p >> k) & 1 for k in range(5)] for p in range(32)]
    weight = np.array([sum(scores[k] * p[k] for k in range(5)) + sum(move[a, b] for a, b in zip(p, p[1:], strict=False)) for p in paths])
    chance = np.exp(weight) / np.exp(weight).sum()
    bounds = np.array([0, 5])
    assert crf.viterbi(scores, bounds, move).tolist() == paths[int(weight.argmax())]
    assert np.allclose(crf.forward_backward(scores, bounds, move)[0], chance @ np.array(paths))


def test_piece_counts_share_beginnings():
    costs = {b"a": 3.0, b"b": 3.0, b"ab": 2.0, b"aba": 9.0, b"c": 1.0}
    assert counts.count_pieces([b"ab", b"aba", b"abab", b"abc", b"b"], costs) == [1, 2, 2, 2, 1]


def test_words_may_be_one_long_piece():
    word = b" telecommunications"
    ranks = "\n".join(f"{base64.b64encode(p).decode()} {k}" for k, p in enumerate([b" tele", b"communications", word]))
    assert counts.count_pieces([word], counts.piece_costs(ranks)) == [1]


def test_notices_name_their_licence(spark):
    texts = [(1, "Some words here.\nReleased under the MIT License."), (2, "a plain line of words\nand one more"), (3, None), (4, "")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = licenses.find_licenses(docs, licenses.fit_license_model(docs)).select("doc_id", "line", "license")
    assert _collected(found) == [(1, 1, "MIT")]


MIT_TERMS = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
    "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
    "persons to whom the Software is furnished to do so, subject to the following conditions:"
)
BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice. 2. "
    "Redistributions in binary form must reproduce the above copyright notice."
)
GPL_TERMS = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
    "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
)
TALK = "We met in 2019 to talk about the weather and the garden, and then had a long walk along the river."


@pytest.mark.parametrize("sampled", [True, False])
def test_notices_in_full_and_inside_other_text(spark, mid_dir, sampled):
    named = [
        (MIT_TERMS, ["MIT"]),
        (GPL_TERMS, ["GPL-3.0"]),
        (f"{BSD_TERMS} 3. Neither the name of the holder may be used to endorse products.", ["BSD-3-Clause"]),
        (f"{TALK} The tool is released under the MIT License, as {TALK}", ["MIT"]),
        (f"{TALK} Licensed under the Apache License, Version 2.0; {TALK}", ["Apache-2.0"]),
        (f"{TALK} Licensed under CC BY-NC 4.0. {TALK} Released under the MIT License.", ["CC-BY-NC-4.0", "MIT"]),
        (BSD_TERMS, []),
        (GPL_TERMS.replace("version 3", "version 2"), []),
        (GPL_TERMS.replace("General", "Lesser General"), []),
        ("This work is licensed under the GNU General Public License, version 2.", []),
        ("Licensed under CC BY 3.0.", []),
        ("Licensed under CC BY-SA 4.0.", []),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", []),
        (TALK, []),
        *[(n, [k]) for k, notices in licenses.TEMPLATES.items() for n in notices if not n.startswith("Redistribution")],
    ]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(named)], "doc_id long, text string")
    model = licenses.fit_license_model(spark.read.parquet(f"{mid_dir}/documents.parquet") if sampled else docs)
    found = licenses.find_licenses(docs, model).select("doc_id", "license")
    assert _collected(found) == sorted((i, k) for i, (_, kinds) in enumerate(named) for k in kinds)


def test_empty_tables_give_empty_results(spark, nothing):
    model = crf.LineModel.neutral(len(quality.FEATURES))
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for df in (
        passages.remove_repeats(nothing),
        similar.similar_groups(nothing),
        repeated_lines.repeated_lines(nothing),
        mixing.repeat_documents(nothing),
        leaks.find_leaks(nothing, benchmark),
        quality.keep_good_documents(nothing, model),
        rules.judge_documents(nothing, model),
        jobs.stored_tokens(nothing),
        counts.count_tokens(nothing, "YQ== 0"),
        licenses.find_licenses(nothing, licenses.fit_license_model(nothing)),
    ):
        assert df.isEmpty()


def test_columns_of_any_name_pass_through(documents):
    kept = quality.keep_good_documents(documents, crf.LineModel.neutral(len(quality.FEATURES)))
    assert kept.columns == documents.columns
    again = mixing.repeat_documents(documents)
    assert again.columns == documents.columns and again.count() > 0
