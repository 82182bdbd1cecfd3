"""Scoring documents by pseudo-likelihood.

A small network sees the words on both sides of a gap and predicts the word in
it.  The sum over all words of a document of their log-probabilities is its
score; per word, it tells natural text from scrambled text or lists.

The words of all documents are counted first.  A word that occurs often enough
to learn from has a code of its own, and rarer ones share a code with others
that are as rare, so the number of codes grows with the vocabulary.  Among the
words of a code, each has the probability that its count gives it.  Codes are the
leaves of a Huffman tree and predicted branch by branch.  Without a context, their probabilities are those of
the counts; the network learns what the words around change about them.

It learns from all documents: each input split trains a copy on its own texts,
and the copies are averaged, row by row, by how often they used the row.
"""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwire.llm.texts import Memo, slices, small_batches, strings

DIM, HIDDEN, SIDE = 16, 32, 2

#: Occurrences behind each code: as many as its vector has numbers.
EVIDENCE = DIM

#: Branches of every node of the tree of codes.
BRANCHES = 32

BATCH, RATE, ROUNDS = 2048, 0.05, 2

#: Different words that a task counts before it hands them on, and rows of a
#: table that are averaged at a time.
COUNTED, BLOCK = 400_000, 1 << 14


def word_hash(word: str) -> int:
    digest = hashlib.blake2b(word.encode("utf-8", "surrogatepass"), digest_size=8).digest()
    return int.from_bytes(digest, "little", signed=True)


def count_words(docs: DataFrame) -> DataFrame:
    """word (its hash) and n, the occurrences in all texts."""
    small_batches(docs.sparkSession)

    def run(batches):
        counts = Counter()

        def counted():
            out = [pa.array(map(word_hash, counts), pa.int64()), pa.array(counts.values(), pa.int64())]
            counts.clear()
            return pa.RecordBatch.from_arrays(out, names=["word", "n"])

        for batch in slices(batches):
            for text in strings(batch):
                counts.update(text.lower().split())
            if len(counts) >= COUNTED:
                yield counted()
        yield counted()

    return docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def vocabulary(words: np.ndarray, n: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Codes for counted words, and the occurrences of each code.

    The first part has ``word`` (sorted hashes), ``code``, and ``share``, the
    log-probability of a word among those of its code.  The last code and share
    stand for all words that were not counted, which have one occurrence."""
    order = np.argsort(words)
    words, n = words[order], np.append(n[order], 1)
    ranked = np.argsort(-n[:-1], kind="stable")
    ranked = np.append(ranked, len(words))
    falling = n[ranked]
    own = np.searchsorted(-falling, -EVIDENCE, side="right")
    code = np.empty(len(n), np.int32)
    code[ranked[:own]] = np.arange(own)
    rare = falling[own:]
    code[ranked[own:]] = own + (np.cumsum(rare) - rare) // EVIDENCE
    sizes = np.bincount(code, weights=n)
    return {"word": words, "code": code, "share": np.log(n / sizes[code]).astype(np.float32)}, sizes


def place_in(known: dict[str, np.ndarray]) -> Memo:
    """Places of words in a vocabulary, by word."""
    words = known["word"]

    def place(word: str) -> int:
        i = int(words.searchsorted(h := word_hash(word)))
        return i if i < len(words) and words[i] == h else len(words)

    return Memo(place)


def leaves(sizes: np.ndarray) -> np.ndarray:
    """How many leaves a Huffman tree for these sizes has at each depth from 1."""
    nodes = max(1, -(-(len(sizes) - 1) // (BRANCHES - 1)))
    spare = nodes * (BRANCHES - 1) + 1 - len(sizes)
    weights = [0.0] * spare + np.sort(sizes).tolist() + [float("inf")]
    ends, leaf, sums, joined = len(weights) - 1, 0, [], 0
    above = np.zeros(ends + nodes, np.int64)
    for node in range(nodes):
        total = 0.0
        for _ in range(BRANCHES):
            if joined == len(sums) or weights[leaf] <= sums[joined]:
                total, above[leaf], leaf = total + weights[leaf], node, leaf + 1
            else:
                total, above[ends + joined], joined = total + sums[joined], node, joined + 1
        sums.append(total)
    depth = np.zeros(nodes, np.int64)
    for node in range(nodes - 2, -1, -1):
        depth[node] = depth[above[ends + node]] + 1
    return np.bincount(depth[above[spare:ends]])


def fresh(sizes: np.ndarray, seed: int = 1) -> dict[str, np.ndarray]:
    """The network before training, for codes with these occurrences, the most
    frequent first.  Fixed are ``first``, the first code at each depth of the
    tree, and ``prior``, the log-probabilities of the branches of each node."""
    rng = np.random.default_rng(seed)
    normal = lambda scale, *shape: rng.normal(0, scale, shape).astype(np.float32)
    first = np.cumsum([0, *leaves(sizes)])
    net = {"first": first, "words": normal(0.3, len(sizes) + 1, DIM), "mix0": np.zeros((1, HIDDEN), np.float32),
           "mix": normal((2 * SIDE * DIM) ** -0.5, 2 * SIDE * DIM, HIDDEN)}
    below = np.zeros(0)
    for i in reversed(range(len(first) - 1)):
        # At each depth, the leaves come before the nodes that branch on.
        row = np.concatenate([sizes[first[i]:first[i + 1]], below])
        row = np.pad(row, (0, -len(row) % BRANCHES)).reshape(-1, BRANCHES)
        below = row.sum(1)
        with np.errstate(divide="ignore"):
            net[f"prior{i}"] = np.log(row / below[:, None]).astype(np.float32)
        net[f"gate{i}"] = np.ones((len(row), HIDDEN), np.float32)
        net[f"out{i}"] = np.zeros((HIDDEN, BRANCHES), np.float32)
    return net


def fixed(name: str) -> bool:
    return name.startswith(("first", "prior"))


def untrained(net: dict) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """For each table that learns: sums of squared gradients, and uses by row."""
    return {k: (np.zeros_like(v), np.zeros(len(v), np.float32)) for k, v in net.items() if not fixed(k)}


def tokens(text: str, memo: dict) -> np.ndarray:
    words = text.lower().split()
    return np.fromiter(map(memo.__getitem__, words), np.int64, len(words))


def _spaced(docs: list[np.ndarray], pad: int) -> tuple[np.ndarray, np.ndarray]:
    """All documents in a row with a gap between them, and where words are."""
    gap = np.full(SIDE, pad)
    line = np.concatenate([gap, *(x for d in docs for x in (d, gap))])
    return line, np.flatnonzero(line != pad)


def _context(net: dict, line: np.ndarray, at: np.ndarray):
    around = line[at[:, None] + np.array([*range(-SIDE, 0), *range(1, SIDE + 1)])]
    seen = net["words"][around].reshape(len(at), -1)
    return around, seen, np.tanh(seen @ net["mix"] + net["mix0"])


def _branches(net: dict, codes: np.ndarray):
    """For each depth, from the deepest: which of ``codes`` are below it, their
    nodes there and the branches that they take."""
    first, rows, place = net["first"], np.zeros(0, np.int64), np.zeros(0, np.int64)
    for i in reversed(range(len(first) - 1)):
        here = np.flatnonzero((codes >= first[i]) & (codes < first[i + 1]))
        place = np.concatenate([place + first[i + 1] - first[i], codes[here] - first[i]])
        rows = np.concatenate([rows, here])
        if len(rows):
            place, branch = np.divmod(place, BRANCHES)
            yield i, rows, place, branch


def _odds(net: dict, i: int, gated: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Logits of all branches of ``nodes`` at depth ``i``, the highest being 0."""
    z = gated @ net[f"out{i}"]
    z += net[f"prior{i}"][nodes]
    z -= z.max(1, keepdims=True)
    return z


def log_probabilities(net: dict, docs: list[np.ndarray]) -> np.ndarray:
    """The log-probability of every code of ``docs``, in a row, given those
    around it."""
    line, at = _spaced(docs, len(net["words"]) - 1)
    out, ones = np.zeros(len(at)), np.ones(BRANCHES, np.float32)
    for start in range(0, len(at), 4096):
        part = at[start:start + 4096]
        _, _, hidden = _context(net, line, part)
        for i, rows, nodes, branch in _branches(net, line[part]):
            z = _odds(net, i, hidden[rows] * net[f"gate{i}"][nodes], nodes)
            out[start + rows] += z[np.arange(len(rows)), branch] - np.log(np.exp(z) @ ones)
    return out


def _by_row(ids: np.ndarray, grads: np.ndarray):
    """Different ``ids``, the sum of the gradients of each, and their number."""
    if ids[0] == ids[-1] and (ids == ids[0]).all():
        return ids[:1], grads.sum(0, keepdims=True), np.array([len(ids)])
    order = np.argsort(ids.astype(np.int32))
    ids = ids[order]
    starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    return ids[starts], np.add.reduceat(grads[order], starts), np.diff(starts, append=len(ids))


def learn(net: dict, past: dict, docs: list[np.ndarray], rng) -> int:
    """Train ``net`` in place on every word of ``docs``, given as codes;
    ``past`` is what ``untrained`` gives.  Returns the number of words."""
    line, at = _spaced(docs, len(net["words"]) - 1)
    at, ones = rng.permutation(at), np.ones(BRANCHES, np.float32)

    def step(name, grads, rows=slice(None), uses=None):
        squares, used = past[name]
        grads = grads / n
        squares[rows] = grown = squares[rows] + grads * grads
        net[name][rows] -= RATE * grads / np.sqrt(grown + 1e-8)
        used[rows] += n if uses is None else uses

    for start in range(0, len(at), BATCH):
        part = at[start:start + BATCH]
        n = len(part)
        around, seen, hidden = _context(net, line, part)
        down = np.zeros_like(hidden)
        for i, rows, nodes, branch in _branches(net, line[part]):
            gate, above = net[f"gate{i}"][nodes], hidden[rows]
            gated = above * gate
            off = np.exp(_odds(net, i, gated, nodes))
            off /= (off @ ones)[:, None]
            off[np.arange(len(rows)), branch] -= 1
            back = off @ net[f"out{i}"].T
            down[rows] += back * gate
            step(f"out{i}", gated.T @ off)
            ids, grads, uses = _by_row(nodes, back * above)
            step(f"gate{i}", grads, ids, uses)
        down *= 1 - hidden * hidden
        ids, grads, uses = _by_row(around.ravel(), (down @ net["mix"].T).reshape(-1, DIM))
        step("mix", seen.T @ down)
        step("mix0", down.sum(0, keepdims=True))
        step("words", grads, ids, uses)
    return len(at)


CHANGES = "part string, block int, ids binary, uses binary, change binary"


def _changes(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)],
                                      names=["part", "block", "ids", "uses", "change"])


def fit(docs: DataFrame, rounds: int = ROUNDS) -> tuple[dict[str, np.ndarray], dict[str, np.ndarray]]:
    """Count the words of all texts of ``docs`` (doc_id, text) and train on them,
    each text in one of the rounds.  Returns the vocabulary and the network.

    Between rounds the changes that all splits made are averaged by Spark in
    blocks of rows.  What comes back is 16 bytes for each different word, and
    once a round the average, about 70 bytes a code."""
    spark = docs.sparkSession
    counts = count_words(docs).toArrow()
    known, sizes = vocabulary(counts["word"].to_numpy(), counts["n"].to_numpy())
    del counts
    net = fresh(sizes)
    shapes = {k: v.shape for k, v in net.items()}
    words = spark.sparkContext.broadcast(known)
    for turn in range(rounds):
        shared = spark.sparkContext.broadcast(net)

        def train(batches, shared=shared, turn=turn):
            old, code = shared.value, words.value["code"]
            mine = {k: v if fixed(k) else v.copy() for k, v in old.items()}
            past, memo, rng = untrained(mine), place_in(words.value), np.random.default_rng(turn)
            for batch in slices(batches):
                learn(mine, past, [code[tokens(t, memo)] for t in strings(batch)], rng)
            for k, (_, used) in past.items():
                for block in range(0, len(used), BLOCK):
                    ids = np.flatnonzero(used[block:block + BLOCK]).astype(np.int32)
                    if len(ids):
                        uses = used[block + ids]
                        change = (mine[k][block + ids] - old[k][block + ids]).astype(np.float16)
                        yield _changes([(k, block, ids.tobytes(), uses.tobytes(), change.tobytes())])

        def average(batches):
            sums = {}
            for batch in batches:
                for k, block, ids, uses, change in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    if (k, block) not in sums:
                        n = min(BLOCK, shapes[k][0] - block)
                        sums[k, block] = np.zeros(n), np.zeros((n, shapes[k][1]))
                    ids, uses = np.frombuffer(ids, np.int32), np.frombuffer(uses, np.float32)
                    sums[k, block][0][ids] += uses
                    sums[k, block][1][ids] += uses[:, None] * np.frombuffer(change, np.float16).reshape(len(ids), -1)
            for (k, block), (uses, total) in sums.items():
                ids = np.flatnonzero(uses).astype(np.int32)
                mean = (total[ids] / uses[ids, None]).astype(np.float32)
                yield _changes([(k, block, ids.tobytes(), None, mean.tobytes())])

        chosen = docs.where(F.pmod(F.xxhash64("doc_id", F.lit(13)), F.lit(rounds)) == turn).select("text")
        means = chosen.mapInArrow(train, CHANGES).repartition("part", "block").mapInArrow(average, CHANGES)
        # The arrays that were handed out stay as they are.
        net = {k: v.copy() for k, v in net.items()}
        for batch in means.toArrow().to_batches():
            for k, block, ids, _, mean in zip(*batch.columns, strict=True):
                ids = np.frombuffer(ids.as_buffer(), np.int32)
                net[k.as_py()][block.as_py() + ids] += np.frombuffer(mean.as_buffer(), np.float32).reshape(len(ids), -1)
        shared.destroy()
    words.destroy()
    return known, net


def score(docs: DataFrame, model: tuple[dict[str, np.ndarray], dict[str, np.ndarray]]) -> DataFrame:
    """doc_id, n_words, log_prob (sum over all words) and per_word of every row.
    A text without words, or null, has log_prob 0 and a null per_word."""
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        known, net = shared.value
        memo = place_in(known)
        for batch in slices(batches):
            texts = [tokens(t, memo) for t in strings(batch)]
            words = np.concatenate(texts)
            logs = log_probabilities(net, np.split(known["code"][words], np.cumsum([*map(len, texts)])[:-1]))
            ends = np.concatenate([[0.0], np.cumsum(logs + known["share"][words])])
            upto = np.cumsum([0, *map(len, texts)])
            sums = list(ends[upto[1:]] - ends[upto[:-1]])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(t) for t in texts], pa.int64()), pa.array(sums, pa.float64()),
                 pa.array([s / len(t) if len(t) else None for s, t in zip(sums, texts, strict=True)], pa.float64())],
                names=["doc_id", "n_words", "log_prob", "per_word"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_words long, log_prob double, per_word double")
