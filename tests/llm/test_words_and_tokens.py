"""Token alignment, spelling variants and toxicity against plain versions, on small rows made up for the tests."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from caseload.llm import spelling, token_alignment
from caseload.llm.toxicity import _Pieces, score_toxicity, text_features

SCHEMA = "doc_id long, text string, word string, pair string, n string, row string"  # with names that the operators use, too


def rows_of(texts):
    return [(i, t, "clash", "clash", "clash", "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    return token_alignment.Tokenizers(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))


TEXTS = [
    None, "", " ", "  two  blanks ", "\n\ttabs and\nlines \n end\n", "Plain words, plain words; and don't stop.", "Plain words, plain words; and don't stop.",
    "<|endoftext|> is text here", "čeština, 日本語 und Größe 🙂🙂", "a▁b", "=" * 300, "x" * 5000, "1,2,3," * 4000, " odd blanks\x1c here", "end ",
    "a well worn phrase " * 3000,
]


def _grouped_plainly(tokenizers, text):
    whole = " " + text
    sides = []
    for ids, table in ((tokenizers.a.encode(whole, add_special_tokens=False).ids, tokenizers.bytes_a), (tokenizers.b.encode(text), tokenizers.bytes_b)):
        if b"".join(table[i] for i in ids) != whole.encode():
            return None
        ends, at = {}, 0
        for i in ids:
            at += len(table[i])
            ends[at] = i
        sides.append(ends)
    groups, start = [], 0
    for end in sorted(sides[0].keys() & sides[1].keys()):
        groups.append([[i for at, i in side.items() if start < at <= end] for side in sides] if end - start < 400 else None)
        start = end
    return groups


@pytest.mark.parametrize("held_pairs", [1_000_000, 20, 0])
def test_aligned_tokens_equal_a_plain_search(spark, tokenizers, held_pairs):
    texts = TEXTS[:-2] if held_pairs else TEXTS[:9]
    docs = spark.createDataFrame(rows_of(texts), SCHEMA).repartition(3)
    got, linked = token_alignment.align_tokens(docs, tokenizers, held_pairs)
    got = {r.doc_id: tuple(r)[1:] for r in got.collect()}
    found = {i: _grouped_plainly(tokenizers, t) if t else None for i, t in enumerate(texts)}
    links = {i: Counter((a, b) for x, y in groups or [] for a in x for b in y) for i, groups in found.items()}
    counts = Counter(pair for pairs in links.values() for pair in pairs)
    best = {a: max(n for (x, _), n in counts.items() if x == a) for a, _ in counts}
    for i, groups in found.items():
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups or [])
        assert got[i] == (
            sum(len(a) for a, _ in groups or []), sum(len(b) for _, b in groups or []), len(groups or []), links[i].total(),
            sum(n for p, n in links[i].items() if counts[p] == best[p[0]]), sum(n * counts[p] for p, n in links[i].items()),
            hashlib.sha256(text.encode()).hexdigest() if groups else "",
        ), texts[i][:40]
    assert {(r.id_a, r.id_b): r.documents for r in linked.collect()} == counts


def test_alignment_of_no_rows_and_of_stretches_across_cuts(spark, tokenizers):
    assert token_alignment.align_tokens(spark.createDataFrame([], SCHEMA), tokenizers)[0].count() == 0
    for text in TEXTS[-2:]:
        (row,) = token_alignment.align_tokens(spark.createDataFrame(rows_of([text]), SCHEMA), tokenizers)[0].collect()
        assert (row.n_a, row.n_b) == (len(tokenizers.a.encode(" " + text, add_special_tokens=False).ids), len(tokenizers.b.encode(text)))


def test_tasks_of_a_process_share_the_loaded_tokenizers(tokenizers):
    sent = cloudpickle.dumps(tokenizers)
    first, second = cloudpickle.loads(sent), cloudpickle.loads(sent)
    assert first.a is second.a and first.b is second.b and first.bytes_a is second.bytes_a


def test_texts_are_aligned_in_small_portions(tokenizers):
    texts = [f"part {i} " * 120_000 for i in range(6)]  # about a megabyte each
    batch = pa.RecordBatch.from_pydict({"row": range(6), "doc_id": range(6), "text": texts})
    portions = list(token_alignment._grouped(tokenizers)(iter([batch])))
    assert max(map(len, portions)) <= 2 and sum(map(len, portions)) == 6


def test_pointers_end_at_the_last_token_of_each_group():
    rng = np.random.default_rng(2)
    for _ in range(200):
        n = int(rng.integers(1, 60))
        ends = [np.unique(np.append(rng.integers(1, n + 1, rng.integers(1, n + 1)), n)) for _ in range(2)]
        both = np.intersect1d(*ends)
        got = token_alignment.last_of_group(*ends)
        for side, last in zip(ends, got):
            assert (ends[1][last] == both[np.searchsorted(both, side)]).all()


def _apart(a, b):
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same + 1 :] == b[same + 1 :] if len(a) == len(b) else a[same:] == b[same + 1 :])


def test_spelling_variants_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(11)
    stems = ["letter", "lettre", "größe", "banana", "aaaaaa", "ababab", "river", "ünter", "x" * 300] + ["".join(rng.choices("abcé", k=rng.randrange(5, 9))) for _ in range(60)]

    def misspelled(word):
        at = rng.randrange(len(word) + 1)
        return rng.choice([word[:at] + rng.choice("abcé") + word[at:], word[:at] + word[at + 1 :], word[:at] + "z" + word[at + 1 :], word])

    words = Counter({w: rng.choice([3, 3, 4, 8, 30]) for stem in stems for w in {stem, misspelled(stem), misspelled(misspelled(stem))} if len(w) >= 5})
    table = spark.createDataFrame(list(words.items()), "word string, n long").repartition(3)
    near = {w: [o for o in words if _apart(w, o)] for w in words}
    usual = {w: min(near[w], key=lambda o: (-words[o], o), default=None) for w in words}
    form = {w: o if o and words[o] >= 2 * words[w] else None for w, o in usual.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    want = {(w, form[w], root(w), words[w], len(near[w]), words.get(form[w])) for w in words}
    assert {tuple(r) for r in spelling.group_variants(table).collect()} == want
    assert any(form[w] and root(w) != form[w] for w in words)  # some forms have a form of their own
    assert spelling.group_variants(table.limit(0)).count() == 0


def test_words_are_counted_over_whole_texts(spark):
    texts = ["Größe GRÖßE größe, naïve×naïve 日本letters letters-letters", None, "", "Letters " * 50_000, "abcd abcd abcd abcd"]
    docs = spark.createDataFrame(rows_of(texts) * 2, SCHEMA)
    got = {r.word: r.n for r in spelling.count_words(docs).collect()}
    assert got == {"größe": 4, "letters": 2 * 50_003}  # U+00D7 lies among the letters; U+00D6 keeps its case
    dropped = {r.word: r.n for r in spelling.count_words(docs, alter=spelling.drop_letters(1)).collect()}
    assert "letters" not in dropped and sum(dropped.values()) >= 2 * 50_003


def _labelled(rng, n):
    plain = "the report was filed after a long day and nobody knew where it had gone or why".split()
    rows = []
    for i in range(n):
        words = rng.choices(plain, k=rng.randrange(5, 60))
        toxic = int(rng.random() < 0.3)
        for _ in range(3 * toxic):  # "grobian..." stands for an insult that only the labels tell
            words.insert(rng.randrange(len(words)), rng.choice(["you idiot", "grobian" + rng.choice(["e", "en", "isch"]), "M0RON!"]))
        rows.append((i, " ".join(words), toxic))
    return rows


def test_toxic_texts_are_told_from_others_that_were_not_learned_from(spark):
    rng = random.Random(12)
    labelled = spark.createDataFrame(_labelled(rng, 900), "doc_id long, text string, toxic int")
    tests = _labelled(rng, 300) + [(1000, None, 0), (1001, "", 0), (1002, "word " * 200_000, 0), (0, "good day", 0), (0, "good day", 0)]
    docs = spark.createDataFrame([(i, t, "clash", "clash", 9) for i, t, _ in tests], "doc_id long, text string, features string, raw string, fold int")
    got = sorted((r.doc_id, r.score) for r in score_toxicity(docs, labelled).collect())
    assert len(got) == len(tests) and all(0 <= s <= 1 for _, s in got)
    scores = dict(got)
    right = sum((scores[i] >= 0.7) == bool(toxic) for i, _, toxic in tests[1:300])
    assert right >= 285
    assert max(scores[i] for i in (1000, 1001, 1002)) < 0.7
    unknown = score_toxicity(docs, labelled.limit(0))
    assert {r.score for r in unknown.collect()} == {0.0}
    assert score_toxicity(docs.limit(0), labelled).count() == 0


def test_features_of_single_texts():
    pieces = _Pieces({"rude.": 3.0})
    got = text_features(["You are RUDE! now", "", None, "fine words here that say nothing rude to anyone at all"], pieces)
    assert got[0].tolist() == pytest.approx([np.log(5), np.log(2), 0.25, 0.75, 3, 0, 0.25, 0.25, 0.25, 0])
    assert not got[1:3].any() and got[3][6] == 0
