"""Spelling variants, hard negatives and address filters against brute force."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from tripwire.llm import negatives, urls, variants


# Spelling variants

def test_words_are_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Ünder ÜBER-naïve x2 AbCdef"), (2, None), (3, ""), (None, "zz9 zz")], "doc_id long, text string")
    got = Counter((r.doc_id, r.word) for r in variants.words(docs, 2).collect())
    assert got == Counter([(1, "Ünder"), (1, "Über"), (1, "naïve"), (1, "abcdef"), (None, "zz"), (None, "zz")])


def brute_force_variants(words, length, occurrences, ratio):
    counts = Counter(w for w in words if w and len(w) >= length)
    counts = {w: n for w, n in counts.items() if n >= occurrences}

    def near(a, b):
        if abs(len(a) - len(b)) > 1 or a == b:
            return False
        a, b = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    out, forms = {}, {}
    for w, n in counts.items():
        others = [x for x in counts if near(w, x)]
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        if best and counts[best] >= ratio * n:
            forms[w] = best
        out[w] = (n, len(others), forms.get(w), counts.get(forms.get(w)))
    for w in out:
        root = w
        while root in forms:
            root = forms[root]
        out[w] = (root, *out[w])
    return out


@pytest.mark.parametrize("block_rows", [1024, 8])
def test_variants_equal_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(variants.near_words, "__defaults__", (block_rows,))
    draw = random.Random(5)
    words = ["".join(draw.choice("abé𝄞") for _ in range(draw.randrange(2, 7))) for _ in range(700)]
    # A chain of forms, copies, and very long words that differ in one letter.
    words += ["catalogue"] * 200 + ["catalogu"] * 20 + ["catalog"] * 2 + ["a" * 5000] * 30 + ["a" * 4999 + "b"] * 3
    words += [None, "", "x", "x"]
    frame = spark.createDataFrame([(w,) for w in words], "word string").repartition(3)
    got = {r.word: (r.root, r.n, r.n_near, r.form, r.form_n)
           for r in variants.spelling_variants(frame, length=2, occurrences=2, ratio=3).collect()}
    assert got == brute_force_variants(words, 2, 2, 3)
    assert got["catalog"][0] == "catalogue"


def test_no_words_have_no_variants(spark):
    assert variants.spelling_variants(spark.createDataFrame([], "word string")).count() == 0


# Hard negatives

def brute_force_negatives(rows, anchors, positives, negatives, low, high):
    width = max(len(v) for _, _, v in rows)
    filled = [(i, y, np.array([*v, *[0] * (width - len(v))])) for i, y, v in rows]
    out = []
    for i, y, v in filled:
        if i not in anchors:
            continue
        scored = sorted((-int(v @ w), j, z) for j, z, w in filled)
        for p, j, _ in [s for s in scored if s[2] == y and s[1] != i][:positives]:
            fits = [s for s in scored if s[2] != y and -low * p <= -100 * s[0] <= -high * p][:negatives]
            out += [(i, j, n + 1, k, -p, -s) for n, (s, k, _) in enumerate(fits)]
    return sorted(out)


def test_negatives_equal_all_products(spark, monkeypatch):
    for name, size in (("ROOT_BRANCHES", 5), ("SHARD_ROWS", 120), ("BLOCK_ROWS", 20), ("LEAF_ROWS", 16)):
        monkeypatch.setattr(negatives, name, size)
    draw = np.random.default_rng(3)
    vectors = draw.integers(-9, 12, (700, 6))
    vectors[200:450] = vectors[200]  # Copies that no plane parts.
    rows = [(i, int(draw.integers(0, 3)), v.tolist()) for i, v in enumerate(vectors)]
    rows += [(900, 7, [5, 5]), (901, 1, [4]), (902, 1, [])]
    odd = [(903, None, [1] * 6), (904, 1, None), (905, 1, [1, None, 3]), (None, 1, [2] * 6)]
    df = spark.createDataFrame(rows + odd, "id long, label int, vector array<long>").repartition(4)
    found = negatives.hard_negatives(df.where("id % 20 = 0"), df, 3, 5)
    got = sorted(tuple(r) for r in found.select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").collect())
    assert got == brute_force_negatives(rows, {i for i, *_ in rows if i % 20 == 0}, 3, 5, 30, 90)


def test_ranges_never_leave_out_a_row_in_the_ring():
    draw = np.random.default_rng(1)
    points = draw.integers(-5, 6, (2000, 4)).astype(float)
    norm2 = (points ** 2).sum(1).max()
    tree = negatives.HyperplaneTree(points, np.zeros(2000), np.arange(2000), norm2)
    asks = {"id": np.arange(50) + 5000, "label": np.ones(50), "same": np.zeros(50, bool), "vector": points[:50],
            "low": np.full(50, 20), "high": np.full(50, 40)}
    place, found, score = tree.search(asks, 4000)
    want = {(q, p) for q, p in itertools.product(range(50), range(2000)) if 20 <= points[q] @ points[p] <= 40}
    assert set(zip(place.tolist(), found.tolist())) == want and len(place) == len(want)


def test_no_vectors_have_no_negatives(spark):
    none = spark.createDataFrame([], "id long, label int, vector array<long>")
    one = spark.createDataFrame([(1, 1, [1, 2])], none.schema)
    assert negatives.hard_negatives(one, none).count() == 0
    assert negatives.hard_negatives(none, one).count() == 0
    assert negatives.hard_negatives(one, one).count() == 0


# Address filters.  All addresses are made up for the tests.

RULES = [urls.Rule("net", "/", "block"), urls.Rule("good.net", "/en/", "allow"), urls.Rule("org", "/fr/", "allow")]


@pytest.fixture(scope="module")
def weights(spark):
    return urls.fit(urls.examples(spark))


def test_longest_rule_decides(spark, weights):
    cases = {
        "http://WWW.Good.net/en/1?x=/fr/": ("www.good.net", "/en/1", "good.net/en/", "allow"),
        "http://good.net/EN/1": ("good.net", "/EN/1", "net/", "block"),
        "http://notgood.net/en/#a": ("notgood.net", "/en/", "net/", "block"),
        "http://good.net?/en/": ("good.net", "", None, "allow"),
        "ftp://a.org/fr/b://c.net/": ("a.org", "/fr/b://c.net/", "org/fr/", "allow"),
        "org://org/fr/\nx": ("org", "/fr/\nx", "org/fr/", "allow"),
        "www.good.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://É.net/" + "long/" * 20_000: ("É.net", "/" + "long/" * 20_000, "net/", "block"),
    }
    pages = spark.createDataFrame([(u, "clash") for u in cases], "url string, rule string")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in urls.judge(pages, RULES, weights).collect()}
    assert got == cases
    assert urls.judge(pages.limit(0), RULES, weights).count() == 0


def test_names_never_seen_are_judged_by_their_parts(spark, weights):
    unwanted = ["http://casino-palace.example/en/4", "https://www.pills-direct.example.com/", "http://m.adult-clips.example/de/1",
                "https://sports-bets.example.net/fr/2", "http://porn-world.example.org/es/3"]
    wanted = ["http://www.sailing-club.example/en/4", "https://bread-recipes.example.com/", "http://m.qzxvw.example/de/1",
              "https://city-museum.example.net/fr/2", "http://klrtph.example.org/es/3"]
    pages = spark.createDataFrame([(u,) for u in unwanted + wanted], "url string")
    verdicts = {r.url: r.verdict for r in urls.judge(pages, [], weights).collect()}
    assert [verdicts[u] for u in unwanted] == ["block"] * 5 and [verdicts[u] for u in wanted] == ["allow"] * 5


def test_without_examples_only_rules_block(spark):
    none = urls.fit(spark.createDataFrame([(None, 1), ("http://a.b", None)], "url string, label int"))
    pages = spark.createDataFrame([("http://casino.example/",), ("http://a.net/",)], "url string")
    assert [r.verdict for r in urls.judge(pages, RULES, none).orderBy("url").collect()] == ["block", "allow"]
