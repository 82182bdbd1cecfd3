"""The corpus operators against brute force, on small tables with odd rows."""

import hashlib
import random
import re

import numpy as np
import pytest

from tripwire.llm import exact_dedup, lm, mixing, neardup, pieces, quality, repeats, secrets, topk, toxicity, training
from tripwire.llm.components import components

DOCS = "doc_id long, text string, source string, id string, label int"


def invented(seed, words=80, vocabulary=400):
    """Invented prose for the tests."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def table(spark, texts, sources=("a",)):
    rows = [(i, t, sources[i % len(sources)], "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def texts():
    base = [invented(s) for s in range(12)]
    near = base[0].replace(base[0].split()[40], "other", 1)
    shared = invented(99, 40)
    return [*base, base[3], base[3], near, None, "", "", " ", "é漢▁\n\tx", "two words", "a" * 700, "a" * 650,
            f"{invented(50)} {shared} {invented(51)}", f"{invented(52)} {shared} {invented(53)}", "ab " * 200,
            "c" * 110, "xyz" * 40 + "end"]


def collected(df, key="doc_id"):
    rows = df.collect()
    out = {r[key]: r for r in rows}
    assert len(out) == len(rows)
    return out


# Exact copies

def test_exact_groups_equal_a_dictionary(spark, texts):
    got = collected(exact_dedup.exact_groups(table(spark, texts), bucket_keys=4))
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(t or "", []).append(i)
    for i, t in enumerate(texts):
        g = groups[t or ""]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(g), len(g), i == max(g))
        assert got[i].text_sha256 == hashlib.sha256((t or "").encode()).hexdigest()


def test_directory_decides_where_texts_are_compared(spark, texts, monkeypatch):
    """Texts of a bucket that the directory does not name are not found, and a key
    range with two owners is found in both."""
    right = exact_dedup.directory

    def without_first(keys, bucket_keys):
        slots, depth = right(keys, bucket_keys)
        return slots.where(slots["bucket"] > slots.agg({"bucket": "min"}).first()[0]), depth

    def owned_twice(keys, bucket_keys):
        slots, depth = right(keys, bucket_keys)
        return slots.unionByName(slots.withColumn("bucket", slots["bucket"] + 1_000_000)), depth

    monkeypatch.setattr(exact_dedup, "directory", without_first)
    assert exact_dedup.exact_groups(table(spark, texts), bucket_keys=4).count() < len(texts)
    monkeypatch.setattr(exact_dedup, "directory", owned_twice)
    assert exact_dedup.exact_groups(table(spark, texts), bucket_keys=4).count() == 2 * len(texts)


def test_directory_splits_overfull_buckets_only(spark):
    keys = spark.range(1000).selectExpr("xxhash64(id) as key")
    slots, depth = exact_dedup.directory(keys, 50)
    rows = slots.collect()
    per_bucket = {}
    bits = {r[0]: r[1] for r in keys.groupBy(exact_dedup._slot(keys.key, depth)).count().collect()}
    for r in rows:
        per_bucket[r.bucket] = per_bucket.get(r.bucket, 0) + bits[r.slot]
    assert sum(per_bucket.values()) == 1000 and max(per_bucket.values()) <= 50
    assert len(per_bucket) < len(rows)


# Repeated passages

def brute_repeats(texts, length):
    seen, out = {}, []
    for t in texts:
        data = (t or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                gone[i:i + length] = b"\x01" * length
            seen[data[i:i + length]] = True
        runs = len(re.findall(b"\x01+", bytes(gone)))
        out.append((len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g)))
    return out


@pytest.mark.parametrize("pieces_per_shard", [1, 2000])
def test_repeats_equal_brute_force(spark, texts, monkeypatch, pieces_per_shard):
    monkeypatch.setattr(repeats, "SHARD_PIECES", pieces_per_shard)
    monkeypatch.setattr(repeats, "SHARD_BYTES", 3000)
    got = collected(repeats.remove_repeats(table(spark, texts), 100))
    for i, want in enumerate(brute_repeats(texts, 100)):
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, bytes(got[i].kept)) == want, i


def test_suffix_order_and_prefixes():
    rng = np.random.default_rng(0)
    text = rng.integers(0, 2, 900).astype(np.uint8)
    text[300:450] = text[:150]
    heads = np.array([0, 200, 300, 850])
    ends, data = [*heads[1:], len(text)], text.tobytes()
    piece = lambda i: int(np.searchsorted(heads, i, side="right") - 1)
    suffix = lambda i: data[i:ends[piece(i)]]
    order = repeats.suffix_array(text, heads)
    assert list(order) == sorted(range(len(text)), key=lambda i: (suffix(i), piece(i)))

    def common(a, b):
        n = 0
        while n < min(len(a), len(b)) and a[n] == b[n]:
            n += 1
        return n

    want = [0] + [common(suffix(a), suffix(b)) for a, b in zip(order, order[1:])]
    assert list(repeats.common_prefixes(text, heads, order)) == want


# Near-duplicates

def similarity(a, b):
    sets = []
    for t in (a, b):
        keys, counts = neardup.shingles(t, neardup.Memo(neardup.word_hash))
        sets.append(dict(zip(keys.tolist(), counts.tolist())))
    both = sum(min(n, sets[1].get(k, 0)) for k, n in sets[0].items())
    every = sum(sets[0].values()) + sum(sets[1].values()) - both
    return both / every if every else 0


@pytest.mark.parametrize("tile_rows", [256, 4])
def test_near_duplicates_equal_all_pairs(spark, texts, monkeypatch, tile_rows):
    monkeypatch.setattr(neardup, "TILE_ROWS", tile_rows)
    chain = [invented(7, 100).split()]
    for i in range(6):
        chain.append([*chain[-1][:i * 9], f"new{i}", *chain[-1][i * 9 + 1:]])
    every = [*texts, *(" ".join(c) for c in chain)]
    root = list(range(len(every)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(every):
        for j in range(i):
            if similarity(a or "", every[j] or "") >= 0.8:
                a_root, b_root = sorted((find(i), find(j)))
                root[b_root] = a_root
    got = collected(neardup.near_duplicates(table(spark, every)))
    assert {i: r.class_id for i, r in got.items()} == {i: find(i) for i in range(len(every))}
    sizes = [find(i) for i in range(len(every))]
    assert all(r.class_size == sizes.count(r.class_id) for r in got.values())


def test_links_grow_with_a_group_and_not_with_its_pairs(spark, monkeypatch):
    monkeypatch.setattr(neardup, "TILE_ROWS", 8)
    alike, other = 300, 5
    bands = spark.range(alike + other).selectExpr("1L as band", "id")
    sets = spark.range(alike + other).selectExpr(
        "id", f"if(id < {alike}, array(1, 2, 3), array(int(id), int(id) + 1000)) as keys")
    roots, links = neardup._connected(bands, sets, spark.createDataFrame([], "a long, b long"), 0.8)
    assert {(r.id, r.root) for r in roots.collect()} == {(i, 0) for i in range(alike)}
    assert alike - 1 <= links.count() < 2 * alike


def test_shared_keys_are_counted_in_pieces(monkeypatch):
    monkeypatch.setattr(neardup, "COLUMNS", 7)
    draw = np.random.default_rng(3)
    sets = [draw.choice(90, n, replace=False).astype(np.int32) for n in (0, 1, 40, 90, 60, 2)]
    got = neardup.shared_counts(sets)
    pairs = [(i, j) for i in range(len(sets)) for j in range(len(sets)) if i != j]
    assert [got[p] for p in pairs] == [len(set(sets[i]) & set(sets[j])) for i, j in pairs]
    assert neardup.shared_counts([np.array([1]), np.array([2])])[0, 1] == 0


def test_kept_darts_agree_as_often_as_sets_are_alike():
    rng = np.random.default_rng(2)
    keys = rng.integers(0, 2**63, 300).astype(np.uint64)
    weights = np.stack([rng.integers(1, 6, 300), rng.integers(1, 6, 300)]).astype(float)
    weights[1, :200] = weights[0, :200]
    k = 4000
    kept = neardup.dart_minhash(np.repeat([0, 1], 300), np.tile(keys, 2), weights.ravel(), 2, k)
    true = np.minimum(*weights).sum() / np.maximum(*weights).sum()
    assert abs((kept[0] == kept[1]).mean() - true) < 4 * (true * (1 - true) / k) ** 0.5


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(5, 5)]
    got = {r.id: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}}


# Mixing

def test_mix_meets_targets_within_half_a_document(spark, texts):
    docs = table(spark, [*texts, *(invented(i, 5 + i % 90) for i in range(200, 700))], ("b", None, "a", "é", "tiny"))
    docs = docs.where("source is null or source != 'tiny' or doc_id < 40")
    from tripwire.llm.queries import curriculum
    plan = mixing.mix(docs.selectExpr("doc_id", "source", "size(filter(split(coalesce(text, ''), '[ \\t-\\r]+'), x -> x != '')) size")
                      .select("doc_id", "source", mixing.F.col("size").cast("long").alias("size")), curriculum)
    rows = plan.collect()
    assert len(rows) == docs.count()
    by = {}
    for r in rows:
        by.setdefault(r.source, []).append(r)
        assert r.taken == r.size * len(r.positions) <= 3 * r.size
        assert all(0 <= p <= 1 for p in r.positions)
    weights = dict(zip(["a", "b", "tiny", "é", None], [5, 2, 1, 5, 2]))
    sizes = {s: rs[0].source_size for s, rs in by.items()}
    # Deal out all words by weight, again and again, as long as some have room.
    target, free, left = dict.fromkeys(sizes, 0.0), set(sizes), sum(sizes.values())
    while free:
        share = {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
        full = {s for s in free if share[s] >= 3 * sizes[s]}
        for s in full or free:
            target[s] = 3.0 * sizes[s] if full else share[s]
        left -= sum(target[s] for s in full)
        free = free - full if full else set()
    for s, rs in by.items():
        assert sum(r.size for r in rs) == sizes[s]
        assert rs[0].target == pytest.approx(target[s])
        assert abs(sum(r.taken for r in rs) - target[s]) <= max(r.size for r in rs) / 2 + 1
    again = {r.doc_id: r.positions for r in plan.collect()}
    assert again == {r.doc_id: r.positions for r in rows}


def test_mix_follows_the_schedule_over_time(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "if(id % 2 = 0, 'x', 'y') source", "10L size")
    ramps = lambda s: s.selectExpr("*", """if(source = 'x', array(named_struct('t', 0D, 'w', 0D), named_struct('t', 1D, 'w', 2D)),
        array(named_struct('t', 0D, 'w', 2D), named_struct('t', 0.5D, 'w', 1D), named_struct('t', 1D, 'w', 0D))) schedule""")
    rows = mixing.mix(docs, ramps).collect()
    early = sum(p < 0.5 for r in rows if r.source == "x" for p in r.positions)
    assert early / 2000 == pytest.approx(0.25, abs=0.01)
    order = mixing.in_training_order(docs, mixing.mix(docs, ramps)).collect()
    assert len(order) == 4000 and sum(r.source == "x" for r in order[:500]) < 150


def test_empty_mix(spark):
    from tripwire.llm.queries import curriculum
    assert mixing.mix(spark.createDataFrame([], "doc_id long, source string, size long"), curriculum).collect() == []
    rows = mixing.mix(spark.createDataFrame([(1, None, 0)], "doc_id long, source string, size long"), curriculum).collect()
    assert [(r.taken, r.target) for r in rows] == [(0, 0.0)]


# Top-k search

def test_top_k_equals_all_products(spark, monkeypatch):
    monkeypatch.setattr(topk, "SHARD_ROWS", 150)
    monkeypatch.setattr(topk, "BLOCK_ROWS", 20)
    monkeypatch.setattr(topk, "LEAF_ROWS", 16)
    rng = np.random.default_rng(4)
    vectors = rng.integers(-20, 20, (600, 8))
    vectors[100:300] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, [1, 2]), (901, []), (902, [3, 4])]
    df = spark.createDataFrame(rows, "id long, vector array<long>")
    got = {}
    for r in topk.top_k(df.where("id % 10 = 0"), df, 7).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    scores = vectors @ vectors.T
    for q in range(0, 600, 10):
        best = sorted((-int(s), i) for i, s in enumerate(scores[q]) if i != q)[:7]
        assert sorted(got[q]) == [(n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert got[900] == [(1, 902, 11)] and 901 not in got


# Secrets.  All credentials here are made up for the tests.

SECRET = 'a password = "hunter2hunter2" b AKIA' + "Q" * 17 + " token:abc " + "0af" * 9 + " API-key API_KEY='xy.z/12+' é secret=" + "b1" * 12


def test_secrets_are_found_in_place(spark, tmp_path):
    found = [(secrets.KINDS[k], SECRET[s:e]) for s, k, e in secrets.find_secrets(SECRET)]
    assert found == [("assign", 'password = "hunter2hunter2'), ("access", "AKIA" + "Q" * 17), ("hex", "0af" * 9),
                     ("assign", "API_KEY='xy.z/12+"), ("assign", "secret=" + "b1" * 12), ("hex", "b1" * 12)]


def test_second_run_scans_no_text_again(spark, texts, tmp_path):
    from tripwire.llm import queries
    table(spark, [*texts, SECRET]).write.parquet(f"{tmp_path}/documents.parquet")
    ledger = str(tmp_path / "ledger")
    first = sorted(queries.secret_findings(spark, str(tmp_path), ledger).collect())
    known = spark.read.parquet(ledger).count()
    assert sorted(queries.secret_findings(spark, str(tmp_path), ledger).collect()) == first
    assert spark.read.parquet(ledger).count() == known == len({t or "" for t in [*texts, SECRET]})
    row = first[-1]
    assert (row.doc_id, row.n_assign, row.n_access, row.n_hex) == (len(texts), 3, 1, 2)
    base = ",".join(f"{secrets.KINDS[k]}:{s}:{e}" for s, k, e in secrets.find_secrets(SECRET))
    assert row.spans == base and row.base_sha256 == hashlib.sha256(base.encode()).hexdigest()


def test_ledger_scans_each_blob_once(spark, tmp_path):
    ledger = str(tmp_path / "ledger")
    docs = table(spark, [SECRET, "clean", None, SECRET])
    first = collected(secrets.scan(docs, ledger))
    assert [len(first[i].found) for i in range(4)] == [6, 0, 0, 6]
    assert spark.read.parquet(ledger).count() == 3
    more = collected(secrets.scan(table(spark, [SECRET, "clean", None, SECRET, "new " + SECRET]), ledger))
    assert len(more[4].found) == 6 and spark.read.parquet(ledger).count() == 4


# SentencePiece

@pytest.fixture(scope="module")
def vocabulary():
    return pieces.read_vocabulary(pieces.default_vocabulary())


@pytest.mark.parametrize("chunk", [20, 1 << 15])
def test_decoding_gives_the_text_back(spark, texts, vocabulary, chunk):
    got = collected(pieces.decode(pieces.encode(table(spark, texts), vocabulary, chunk), vocabulary))
    assert {i: r.text for i, r in got.items()} == {i: t or "" for i, t in enumerate(texts)}


def test_giant_texts_get_the_ids_of_short_ones(spark, texts, vocabulary):
    docs = table(spark, [*texts, *(invented(i, 300) for i in range(40)), "aaa aa\n\n  aaaa " * 30])
    short = docs.where("text is null or not text rlike '[^ \n]{64}'")
    ids = lambda chunk: {i: r.ids for i, r in collected(pieces.encode(short, vocabulary, chunk)).items()}
    assert ids(64) == ids(1 << 15)


def test_pieces_are_about_as_many_as_the_library_makes(vocabulary):
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=pieces.default_vocabulary())
    cutter = pieces.Cutter(vocabulary)
    count = lambda text: len(cutter.encode(" " + text)) // 4
    assert [count(w) for w in ("administration", "information", "the", "national government")] == [1, 1, 1, 2]
    prose = ("The committee has published its yearly report on the drinking water of the northern towns. Most samples "
             "were clean, although two wells near the old harbour will be closed until repairs are finished.")
    assert abs(count(prose) / len(model.encode(prose)) - 1) <= 0.05


def test_chunks_score_as_much_as_the_whole(vocabulary):
    cutter, rng = pieces.Cutter(vocabulary), random.Random(1)
    score = {i: s for i, s in vocabulary["pieces"].values()}
    total = lambda ids: sum(score.get(i, 0) for i in np.frombuffer(ids, np.int32).tolist())
    for _ in range(60):
        text = " " + "".join(rng.choice(["the", "ing", " ", "  ", "\n", "é", "漢", "▁", "ation", "x"]) for _ in range(60))
        size = rng.choice([5, 17, 40, 64])
        chunks = [(text[i:i + size], text[i + size:i + size + cutter.reach]) for i in range(0, len(text), size)]
        ways = pieces.route([cutter.transfer(*c) for c in chunks])
        parts = b"".join(cutter.chunk(*c, *w) for c, w in zip(chunks, ways))
        assert total(parts) == total(cutter.trace(text, 0, len(text), len(text))[1]) == total(cutter.encode(text))


def test_best_cut_equals_all_cuts(vocabulary):
    cutter = pieces.Cutter(vocabulary)

    def best(text):
        if not text:
            return 0.0
        return max(vocabulary["pieces"][text[:n]][1] + best(text[n:]) for n in range(1, len(text) + 1) if text[:n] in vocabulary["pieces"])

    for word in (" the", " thing", " nation", " abcabc"):
        assert cutter.trace(word, 0, len(word), len(word))[0] == best(word)


# Trained models

def test_fold_is_the_crc_of_the_id(spark):
    import zlib
    rows = spark.range(50).select("id", training.fold("id", 3).alias("f")).collect()
    assert all(r.f == zlib.crc32(str(r.id).encode()) % 3 for r in rows)


def judged(spark, module, bad):
    docs = table(spark, [*(invented(i, 30) for i in range(200)), *(bad(i) for i in range(200, 400)), None, ""])
    labels = spark.range(400).selectExpr("id doc_id", "int(id >= 200) mark").where("doc_id % 4 != 0")
    model = module.fit(docs, labels, "mark", 200)
    rows = docs.select("doc_id", module.score(docs.text, model).alias("score")).collect()
    assert len(rows) == 402 and all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.doc_id % 4 == 0 and r.doc_id < 400]
    return sum((r.score >= 0.5) == (r.doc_id >= 200) for r in held) / len(held)


def test_quality_of_held_out_texts(spark):
    assert judged(spark, quality, lambda i: invented(i, 30).replace(" ", "## ")) > 0.95


def test_toxicity_of_held_out_texts(spark):
    assert judged(spark, toxicity, lambda i: invented(i, 30) + " rotten" * (1 + i % 2)) > 0.95


def test_pairs_count_where_single_words_do_not():
    """A word is bad only together with another."""
    rng = random.Random(3)
    rows = [(a, b) for a in (0, 1) for b in (0, 1) for _ in range(300)]
    texts = [" ".join(rng.sample(["one", "two", "six", "ten"], 2) + ["rude"] * a + ["group"] * b) for a, b in rows]
    labels = np.array([a == b for a, b in rows], dtype=np.int64)
    score = toxicity.scorer(toxicity.train(texts, labels))
    assert np.mean([(score(t) >= 0.5) == y for t, y in zip(texts, labels)]) > 0.95


def test_models_without_labels(spark, texts):
    docs, none = table(spark, texts), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for module in (quality, toxicity):
        rows = docs.select(module.score(docs.text, module.fit(docs, none)).alias("s")).collect()
        assert all(0 <= r.s <= 1 for r in rows)


def test_real_order_is_likelier_than_scrambled(spark):
    line = "alpha beta gamma delta epsilon zeta eta theta iota kappa".split()
    tale = lambda i: " ".join((line[i % 10:] + line[:i % 10]) * 6)
    docs = table(spark, [*(tale(i) for i in range(1500)), None])
    rng = random.Random(0)
    net = lm.fit(docs)
    trial = table(spark, [tale(3), " ".join(rng.sample(tale(3).split(), 60)), None, " "])
    got = collected(lm.score(trial, net))
    assert got[0].per_word > got[1].per_word + 1
    assert (got[2].n_words, got[2].log_prob, got[2].per_word) == (0, 0.0, None)


def test_training_predicts_every_word():
    net = lm.fresh(np.ones(50))
    docs = [np.arange(5), np.arange(0), np.arange(40)]
    assert lm.learn(net, lm.untrained(net), docs, np.random.default_rng(0)) == 45


def test_word_probabilities_sum_to_one():
    n = np.array([900, 40, *range(1, 60), *[1] * 20000])
    known, sizes = lm.vocabulary(np.random.default_rng(1).permutation(len(n)), n)
    net = lm.fresh(sizes, 2)
    rng = np.random.default_rng(3)
    for k, v in net.items():
        if k.startswith(("out", "gate")):
            v += rng.normal(0, 0.3, v.shape)
    logs = lm.log_probabilities(net, [np.array([5, c, 9]) for c in known["code"]])[1::3]
    assert "out2" in net and np.exp(logs + known["share"]).sum() == pytest.approx(1, abs=1e-3)


def test_each_word_is_as_likely_as_it_is_frequent(spark):
    """However many words there are, none takes over the odds of another."""
    often = [f"often{i}" for i in range(40)]
    docs = table(spark, [" ".join([*often, *(f"rare{i}x{j}" for j in range(300))]) for i in range(100)])
    known, net = lm.fit(docs)
    assert len(known["word"]) == 30040 and len(net["words"]) > 30000 / lm.EVIDENCE
    codes = known["code"][[lm.place_in(known)[w] for w in often]]
    assert len(set(codes)) == 40 and not set(codes) & set(known["code"][[lm.place_in(known)[f"rare{i}x7"] for i in range(100)]])
    got = collected(lm.score(table(spark, [*often, "rare3x5", "never"]), (known, net)))
    assert min(got[i].per_word for i in range(40)) > max(got[i].per_word for i in (40, 41)) + 2


def test_empty_tables(spark, vocabulary, tmp_path):
    docs = spark.createDataFrame([], DOCS)
    assert exact_dedup.exact_groups(docs).count() == 0
    assert repeats.remove_repeats(docs).count() == 0
    assert neardup.near_duplicates(docs).count() == 0
    assert secrets.scan(docs, str(tmp_path / "ledger")).count() == 0
    assert pieces.encode(docs, vocabulary).count() == 0
    assert lm.score(docs, lm.fit(docs)).count() == 0
    vectors = spark.createDataFrame([], "id long, vector array<long>")
    assert topk.top_k(vectors, vectors).count() == 0
