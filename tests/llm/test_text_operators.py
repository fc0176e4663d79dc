"""Corpus operators against plain versions of the same rules, on small rows with odd ones among them."""

import hashlib
import random
import re
import time

import corpus_pipeline
import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from caseload.llm import license_scan, mixing, pii, revisits, secret_scan, simhash_dedup, substring_dedup
from caseload.llm.decontamination import find_benchmark_text
from caseload.llm.fm_index import seen_earlier
from caseload.llm.language_id import identify_languages, learn_languages
from caseload.llm.quality_rules import judge_quality
from caseload.operators import connected_components

WORD = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, lang string, source string, spans string"


def prose(rng, n, words="alpha beta gamma delta river stone house green light under over seven paper window".split()):
    return " ".join(rng.choice(words) + str(rng.randrange(40)) * rng.randrange(2) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Random texts with copies, a shared passage, loops and odd rows; all made up for the tests."""
    rng = random.Random(5)
    shared, texts = prose(rng, 45), [prose(rng, rng.randrange(1, 120)) for _ in range(40)]
    texts += [texts[3], texts[3], texts[7] + " end", f"{prose(rng, 9)} {shared} x", f"{shared} {prose(rng, 30)}"]
    texts += ["a b " * 60, "loop " * 25, None, "", " \t\n", "é", "one word only " * 12, "ONE two ONE"]
    return [(i * 3, t, "en", "s", "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_windows_seen_earlier_match_a_plain_search():
    rng = np.random.default_rng(1)
    for window in (1, 4, 7, 20):
        for _ in range(20):
            lengths = rng.integers(0, 40, rng.integers(1, 9))
            words = rng.integers(0, 3, lengths.sum()).astype(np.uint64)
            ends, seen, want, start = np.cumsum(lengths), set(), np.zeros(lengths.sum(), bool), 0
            for end in ends:
                for at in range(start, end - window + 1):
                    key = tuple(words[at : at + window])
                    want[at] = key in seen
                    seen.add(key)
                start = end
            assert (seen_earlier(words, ends, window) == want).all()


@pytest.mark.parametrize("shard_words", [1_000_000, 50])
def test_repeated_passages_match_a_plain_search(docs, rows, shard_words):
    got = {r.doc_id: r for r in substring_dedup.remove_repeated_passages(docs, shard_words=shard_words).collect()}
    seen = set()
    for doc_id, text, *_ in rows:
        words, gone = re.findall(WORD, text or ""), set()
        for at in range(len(words) - 19):
            key = tuple(words[at : at + 20])
            gone |= set(range(at, at + 20)) if key in seen else set()
            seen.add(key)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        r = got[doc_id]
        assert (r.n_words, r.n_removed, r.kept_text) == (len(words), len(gone), kept)
        assert r.kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()


@pytest.mark.parametrize("n", range(21))
def test_a_short_text_alone_has_no_passages_until_a_window_fits(n):
    text, first = substring_dedup._passages([b"w " * n], 20)[2:4]
    assert len(text) == len(first) == (n == 20)


def test_different_surroundings_of_a_shared_passage_do_not_meet_in_one_group(spark):
    rng = random.Random(8)
    texts = [" ".join([*(f"a{rng.random()}" for _ in range(25)), *(f"shared{k}" for k in range(25)), *(f"b{rng.random()}" for _ in range(25))]) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("text", F.col("text").cast("binary"))
    groups = substring_dedup._meeting_passages(docs, 20, 2000).filter("words is not null").groupBy("anchor")
    assert groups.agg(F.count_distinct("words").alias("n")).agg(F.max("n")).first()[0] <= 50
    got = substring_dedup.remove_repeated_passages(docs, shard_words=2000).groupBy("n_removed").count().collect()
    assert {r.n_removed: r["count"] for r in got} == {0: 1, 25: 299}


def test_rows_without_an_id_keep_their_words(spark):
    docs = spark.createDataFrame([(None, "w " * 30), (1, "w " * 30)], "doc_id long, text string")
    got = {r.doc_id: r.n_removed for r in substring_dedup.remove_repeated_passages(docs).collect()}
    assert got[None] == 0 and got[1] == 29


def test_fingerprints_and_groups_match_all_pairs(docs, rows):
    def plain(text):
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(WORD, words)
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64)) if words else 0

    prints = {r[0]: plain(r[1]) for r in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    got = simhash_dedup.near_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.print % 2**64, r.component_id) for r in got} == {i: (prints[i], group[i]) for i in prints}


def test_tree_finds_close_fingerprints_in_dense_sets():
    rng = np.random.default_rng(2)
    centres = rng.integers(0, 2**63, 300, dtype=np.uint64)
    near = (centres[:, None] ^ (np.uint64(1) << rng.integers(0, 64, (300, 9), dtype=np.uint64))).ravel()
    prints = np.unique(np.concatenate((centres, near)))
    want = np.arange(len(prints))
    a, b = np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 3)
    for _ in range(20):
        np.minimum.at(want, a, want[b])
    assert (simhash_dedup.link_tree(prints, 3) == want).all()


def test_components_reach_along_paths(spark):
    path = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7), (None, 3)]
    got = dict(connected_components(spark.createDataFrame(path, "x long, y long")).distinct().collect())
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_quality_counts_match_plain_ones(docs, rows):
    got = {r.doc_id: r for r in judge_quality(docs).collect()}
    for doc_id, text, *_ in rows:
        words, lines = re.findall(WORD, text or ""), [x for x in (text or "").split("\n") if re.search(WORD, x)]
        found = {}
        for at in range(len(words) - 7):
            found.setdefault(tuple(words[at : at + 8]), []).append(at)
        twice = {i for at in found.values() if len(at) > 1 for start in at for i in range(start, start + 8)}
        r = got[doc_id]
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(twice))
        assert r.base_failed == (len(words) < 20 or 100 * len(twice) > 30 * len(words))
        assert not (r.base_failed and r.kept)


def test_quality_rules_reject_what_no_language_looks_like(spark):
    rng = random.Random(1)
    texts = [prose(rng, 200).replace("alpha", "the") for _ in range(60)] + ["@@## %% " + "x9$ K7! " * 4 + prose(rng, 60).upper() + " ## $$" * 40]
    got = judge_quality(spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id int, text string, lang string"))
    assert [r.doc_id for r in got.filter("not kept").collect()] == [60]


def test_languages_of_held_out_and_mixed_texts(spark):
    rng = random.Random(3)
    tongues = {"aa": "kato mira solen tarik".split(), "bb": "wxyz qwop zzyk vuxq".split(), "ru": "слово река дом".split()}
    rows = [(i, " ".join(rng.choices(tongues[k], k=30)), k) for i, k in enumerate(list(tongues) * 20)]
    model = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    mixed = "kato mira solen tarik " * 3 + "wxyz qwop zzyk vuxq wxyz " * 3
    tests = [(1, "tarik solen", "bb"), (2, "дом река", "aa"), (3, None, "aa"), (4, "12 !", "aa"), (5, mixed, None)]
    got = {r.doc_id: r for r in identify_languages(spark.createDataFrame(tests, "doc_id long, text string, lang string"), model).collect()}
    assert [got[i].lang_pred for i in range(1, 6)] == ["aa", "ru", "und", "und", "bb"]
    assert [(s.lang, s.first_word, s.last_word) for s in got[5].spans] == [("aa", 0, 11), ("bb", 12, 26)]
    assert got[3].score == 0 and 0 < got[5].score < 1


def test_benchmark_text_is_found_under_other_names_and_numbers(spark):
    item = "Yesterday Anna bought 12 red apples and gave 5 of these apples to her brother Tom before lunch"
    other = item.replace("Anna", "Maria").replace("12", "40").replace("5 ", "9 ").replace("Tom", "Luis")
    tests = [(1, "Intro text. " + item), (2, other + " more"), (3, other.replace("Luis", "Maria")), (4, "red apples"), (5, None)]
    got = find_benchmark_text(spark.createDataFrame(tests, "doc_id long, text string"), spark.createDataFrame([(7, item), (8, None)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} >= {(1, 7), (2, 7)}
    assert not got.filter("doc_id > 3").count()


def test_short_and_slot_dense_benchmark_items_are_found_whole(spark):
    trains = "Trains cover 60 km in 2 hours and 90 km in 3 hours and 120 km in 4 hours"
    capital = "What is the capital of France?"
    tests = [(1, f"He said: {trains} today"), (2, f"Quiz 7 {capital} Paris."), (3, trains.replace("60", "50")), (4, trains.replace("60", "90")),
             (5, "What is the capital of Spain?"), (6, "Trains cover 60 km in 2 hours"), (7, None)]
    items = spark.createDataFrame([(1, trains), (2, capital), (3, "?"), (4, " ")], "item_id long, text string")
    got = find_benchmark_text(spark.createDataFrame(tests, "doc_id long, text string"), items).collect()
    assert {(r.doc_id, r.item_id, r.n_windows, r.first_word) for r in got} == {(1, 1, 1, 2), (2, 2, 1, 2), (3, 1, 1, 0)}


def test_benchmark_search_moves_no_texts(spark):
    item = "Yesterday Anna bought 12 red apples and gave 5 of these apples to her brother Tom before lunch"
    docs = spark.createDataFrame([(1, "Intro text. " + item), (1, "another text with this id"), (None, item)], "doc_id long, text string")
    got = find_benchmark_text(docs, spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert "Join" not in got._jdf.queryExecution().executedPlan().toString()  # matches bring their words along
    assert [(r.doc_id, r.item_id, r.first_word) for r in got.collect()] == [(1, 7, 2)]


def _spans(text):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind, value):
        digits = re.sub(r"\D", "", value)
        luhn = sum(int(c) * (1 + i % 2) - 9 * (int(c) * (1 + i % 2) > 9) for i, c in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": kind != "ip" or all(int(p) < 256 for p in value.split(".")), "card": 14 <= len(digits) <= 19 and luhn, "phone": 10 <= len(digits) <= 15}[kind]

    return sorted((m.start(), n, m.end(), k) for n, (k, p) in enumerate(patterns.items(), 1) for m in re.finditer(p, text or "") if valid(k, m[0]))


def test_personal_data_matches_plain_patterns(spark):
    # Addresses and numbers made up for the test.
    texts = ["a@b.c_d@e.f 1.2.3.4.5.6.7.8", "9" * 30_000, "x@" * 3000, "1.2.3.0004 999999999999999.1.1.1 é 1.1.1.1", None, "",
             "+1 (017) 555-7713 4785380592391139 4111 1111 1111 1111é", "a@b.c" * 3, "call +44 20 7946 0958, a@b.com"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = pii.find_personal_data(docs)
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in found.collect()}
    assert got == {i: s for i, t in enumerate(texts) if (s := _spans(t))}
    clean = dict(pii.sanitise(docs, found).collect())
    assert clean[8] == "call [phone], [email]" and clean[4] is None and clean[5] == ""


def test_repeated_rows_and_rows_without_an_id_are_cleaned_and_kept(spark, tmp_path):
    # Addresses made up for the test.
    text = "write to ann@b.org or bob@c.org or 10.1.2.3 today"
    docs = spark.createDataFrame([(1, text, 49), (1, text, 49), (None, "x " + text, 51), (None, "plain", 5)], "doc_id long, text string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    assert len(pii.find_personal_data(docs.filter("doc_id = 1")).first().spans) == 3
    clean = "write to [email] or [email] or [ip] today"
    got = corpus_pipeline.remove_personal_data(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == [(0, "plain"), (0, "x " + clean), (1, clean), (1, clean)]
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id or 0) for r in left if r.text == text) == [1] and "plain" in {r.text for r in left}


def test_terms_that_stand_beside_one_value_only_are_found(spark):
    # A made-up person whose office is named nowhere else.
    texts = [f"word{i} the zanzibar office jo@x.org the {'q' * (i + 1)} of" for i in range(4)] + ["the office of the " * 9] * 3
    found = pii.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    terms = {texts[r.doc_id][s.start : s.stop] for r in found.collect() for s in r.spans if s.kind == "term"}
    assert terms == {"zanzibar"}


def test_revealing_terms_are_found_wherever_they_stand(spark):
    """Forty made-up people; each is named beside one address in a few texts, with marks, and alone in others."""
    rng, letters = random.Random(3), "abdeiklmnorstu"
    common = ["please", "the", "office", "mail", "today", "about", "letter", "soon", "write"]
    people = ["".join(rng.choices(letters, k=8)).title() for _ in range(40)]
    texts = [f"{' '.join(rng.sample(common, 5))}." for _ in range(400)]
    for name in people:
        texts += [f"{' '.join(rng.sample(common, 6))} {name}, {' '.join(rng.sample(common, 4))}: {name.lower()}@x.org soon. The end" for _ in range(4)]
        texts += [f"Nobody saw ({name}) {rng.choice(common)}.\n{name}'s letter" for _ in range(2)]
    found = pii.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    terms = [texts[r.doc_id][s.start : s.stop] for r in found.collect() for s in r.spans if s.kind == "term"]
    assert set(terms) <= set(people) | {f"{p}'s" for p in people}  # common words stay
    assert sum(t in people for t in terms) >= 0.9 * 40 * 6


def test_words_are_compared_with_terms_where_they_are_read(spark):
    docs = spark.createDataFrame([(1, "Ask Zoe or Zoe's aunt."), (2, "zoe and Ada, Ada"), (3, None), (4, "nobody")], "doc_id long, text string")
    terms = spark.createDataFrame([("Zoe",), ("Ada",), ("Kim",)], "word string").checkpoint()
    for block_terms in (1, 100):
        found = pii.find_terms(docs, terms, block_terms)
        assert sorted((r.doc_id, r.start, r.stop) for r in found.collect()) == [(1, 4, 7), (2, 8, 11), (2, 13, 16)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin [word" in plan and "SortMergeJoin [word" not in plan


def test_rates_meet_targets(spark):
    rng = np.random.default_rng(0)
    rows = [(i, float(rng.integers(1, 900)), [float(p), float(1 - p)]) for i, p in enumerate(rng.random(400))] + [(999, 0.0, [0.5, 0.5])]
    posteriors = spark.createDataFrame(rows, "doc_id long, tokens double, posterior array<double>")
    got = mixing.fit_rates(posteriors, {"x": 0.7, "y": 0.3}).collect()
    assert min(r.rate for r in got) >= 0
    total = np.array([r.rate * r.tokens * np.array(r.posterior) for r in got]).sum(axis=0)
    assert total / total.sum() == pytest.approx([0.7, 0.3], abs=2e-3)
    assert total.sum() == pytest.approx(sum(r[1] for r in rows), rel=2e-3)


@pytest.mark.parametrize("longest", [5_000.0, 200_000.0])
def test_rates_meet_targets_among_documents_of_very_different_length(spark, longest, recwarn):
    rng = np.random.default_rng(1)
    rows = [(i, float(x), np.eye(3)[rng.choice(3, p=[0.6, 0.3, 0.1])]) for i, x in enumerate(rng.lognormal(5, 1.5, 2000))]
    rows += [(5000 + i, longest, np.eye(3)[2]) for i in range(3)]
    rows = [(i, x, [float(p) for p in 0.01 + 0.97 * kind]) for i, x, kind in rows]
    got = mixing.fit_rates(spark.createDataFrame(rows, "doc_id long, tokens double, posterior array<double>"), {"good": 0.94, "poor": 0.04, "toxic": 0.02}).collect()
    total = np.array([r.rate * r.tokens * np.array(r.posterior) for r in got]).sum(axis=0)
    assert total / total.sum() == pytest.approx([0.94, 0.04, 0.02], abs=1e-3)
    assert not [w for w in recwarn if "Target shares" in str(w.message)]


def test_targets_out_of_reach_are_reported(spark):
    posteriors = spark.createDataFrame([(i, 10.0 + i, [0.5, 0.5]) for i in range(9)], "doc_id long, tokens double, posterior array<double>")
    with pytest.warns(UserWarning, match="x 0.5000 of 0.9000"):
        mixing.fit_rates(posteriors, {"x": 0.9, "y": 0.1})


def test_licence_families_are_told_apart(spark):
    rng = random.Random(4)
    texts = [prose(rng, 30) for _ in range(150)] + ["x\nReleased under the MIT License.", "Licensed under the Apache License, Version 2.0.\nend", None, ""]
    got = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.line, r.family) for r in got} == {(150, 1, "mit"), (151, 0, "apache")}


WRAPPED = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights""",
    "gpl": """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or""",
    "bsd": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are
met:""",
    "apache": """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at""",
    "mpl": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at""",
}


def test_wrapped_notices_are_found_and_other_legal_text_is_not(spark):
    rng = random.Random(6)
    other = """The parties agree that the terms of this contract are subject to the law of the
land, and that no party may distribute copies of these documents without permission."""
    texts = [prose(rng, 40) for _ in range(200)] + [f"{prose(rng, 9)}\n{prose(rng, 5)}\n{notice}\n{prose(rng, 30)}" for notice in WRAPPED.values()]
    texts += [other, f"{WRAPPED['mit']}\n\n{prose(rng, 9)}\n\n{WRAPPED['mit']}"]
    docs = spark.createDataFrame([(i, t, 0, "clash") for i, t in enumerate(texts)] * 2, "doc_id long, text string, line int, words string")
    got = sorted((r.doc_id, r.family) for r in license_scan.scan_licenses(docs).collect())
    assert got == [(200 + i, family) for i, family in enumerate(WRAPPED)] + [(206, "mit")] * 2


def test_secrets_are_told_from_checksums(spark):
    # Keys and checksums made up for the test.
    def key(i):
        return hashlib.sha1(str(i).encode()).hexdigest()

    texts = [f'set token = "{key(i)}" now' if i % 2 else f"see commit {key(i)} there" for i in range(80)] + [None, "short"]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    findings = secret_scan.find_candidates(docs).withColumn("is_secret", F.col("doc_id") % 2 == 1).cache()
    got = secret_scan.scan_secrets(docs, findings.filter("doc_id < 60")).filter("doc_id >= 60").collect()
    assert {r.doc_id for r in got if r.is_secret} == set(range(61, 80, 2)) and len(got) == 20
    assert all(texts[r.doc_id][r.start :].startswith(r.candidate) for r in got)


def test_looking_for_secrets_reads_prose_about_as_fast_as_looking_for_long_runs(spark):
    text = " ".join(["the river ran past a stone house, and nobody had seen it before."] * 20_000)
    docs = spark.createDataFrame([(text,)], "text string").cache()

    def seconds(pattern):
        took = []
        for _ in range(3):
            start = time.perf_counter()
            assert docs.select(F.regexp_count("text", F.lit(pattern))).first()[0] == 0
            took.append(time.perf_counter() - start)
        return min(took)

    assert seconds(secret_scan.CANDIDATE) < 8 * seconds(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+")


def test_short_and_plain_secrets_are_candidates_at_their_place(spark):
    # Secrets made up for the test.
    texts = {
        'password = "Tr0ub4dor&3"': "Tr0ub4dor&3", "x password: hunter2hunter2 y": "hunter2hunter2", 'secret = "kQzWmPxTrBvNcLdFgHjK"': "kQzWmPxTrBvNcLdFgHjK",
        "API_KEY=04dbebab91ab85687d33": "04dbebab91ab85687d33", "id QUJDREVGR0hJSktMTU5PUDE= end": "QUJDREVGR0hJSktMTU5PUDE=", "the token was lost": None,
        "é token => 'abcdef' " * 2: "abcdef", "1234,5678," * 20_000: None, "": None,
    }
    rows = [(i, t, None, 0, "clash") for i, t in enumerate(texts)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, at int, candidate string")
    got = secret_scan.find_candidates(docs).collect()
    places = {r.doc_id: [] for r in got}
    for r in got:
        places[r.doc_id].append(r.start)
    want = {i: [m.start() for m in re.finditer(re.escape(v), t)] * 2 for i, (t, v) in enumerate(texts.items()) if v}
    assert {i: sorted(p) for i, p in places.items()} == {i: sorted(p) for i, p in want.items()}


def test_revisits_take_the_latest_earlier_response(spark):
    def row(number, url, day, kind, **headers):
        return number, url, f"2024-01-{day} 10:00:00", kind, {k.replace("_", "-"): v for k, v in headers.items()}, f"b{number}" if kind == "response" else None

    captures = spark.createDataFrame(
        [
            row(1, "http://www.A.org/p/?utm_source=x", "01", "response", etag="e1", content_type="html"),
            row(2, "https://a.org/p", "03", "response", etag="e2", date="old", content_type="html"),
            row(3, "https://a.org/p#top", "02", "revisit", etag="e1", content_type="none"),
            row(4, "https://a.org/p", "09", "revisit", date="new"),
            row(5, "https://a.org/p", "09", "revisit", etag="e9"),
            row(6, "https://a.org/p", "01", "revisit"),
            row(7, None, "09", "revisit"),
        ],
        "record_id long, url string, captured_at string, type string, headers map<string,string>, body string",
    )
    got = {r.record_id: r for r in revisits.resolve_revisits(captures).collect()}
    assert {i: (r.source_id, r.status, r.body) for i, r in got.items()} == {
        3: (1, "resolved", "b1"), 4: (2, "resolved", "b2"), 5: (2, "changed", None), 6: (None, "missing", None), 7: (None, "missing", None),
    }
    assert got[4].headers == {"etag": "e2", "date": "new", "content-type": "html"}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert not substring_dedup.remove_repeated_passages(none).count()
    assert not simhash_dedup.near_duplicate_groups(none).count()
    assert not judge_quality(none).count()
    assert not identify_languages(none, learn_languages(none)).count()
    assert not find_benchmark_text(none, none.withColumnRenamed("doc_id", "item_id")).count()
    assert not pii.find_personal_data(none).count()
    assert not mixing.mix_to_targets(none, spark.createDataFrame([], "doc_id long, domain string"), {"a": 1.0, "b": 1.0}).count()
    assert not license_scan.scan_licenses(none).count()
    assert not secret_scan.scan_secrets(none, secret_scan.find_candidates(none).withColumn("is_secret", F.lit(True))).count()
