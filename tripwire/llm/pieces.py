"""Encoding texts with a SentencePiece vocabulary, and decoding them.

A text is cut into pieces of the vocabulary so that their scores add up to the
most.  Texts of any length are handled by scanning in parallel: a giant document
is split into chunks, and each yields a matrix of the best score from every way
to enter it to every way to leave it, as a piece may reach across a border.  The
matrices combine by maxima of sums, which gives the borders that the best cut
crosses; then each chunk is cut on its own.
"""

from __future__ import annotations

import os
import re
import uuid
from array import array
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tripwire.llm.texts import Memo, slices, small_batches, staged, strings

#: Characters in a chunk; longer texts are split.
CHUNK = 1 << 16

#: What one piece costs beside its rank, in a vocabulary that only ranks its pieces.
PIECE_COST = 1 << 22


def read_vocabulary(path: str) -> dict:
    """Pieces, ids and scores of a SentencePiece model file with byte pieces.
    Spaces stand for the model's space marks.

    Scores that are log-probabilities are kept.  Those of a model made by merging
    are whole numbers, the ranks of the merges, and do not add up to anything; there
    the best cut has the fewest pieces and, of equals, those merged first."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.vocab_size())
    plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    ranked = all(model.get_score(i) == int(model.get_score(i)) for i in plain)
    cost = PIECE_COST if ranked else 0
    pieces = {model.id_to_piece(i).replace("▁", " "): (i, model.get_score(i) - cost) for i in plain}
    return {"pieces": pieces, "bytes": {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}}


class Cutter:
    """Finds best-scoring cuts of texts into pieces of one vocabulary."""

    def __init__(self, vocabulary: dict):
        self.pieces, self.bytes = vocabulary["pieces"], vocabulary["bytes"]
        self.reach = max(map(len, self.pieces))
        self.unknown = min(s for _, s in self.pieces.values()) - 10
        # A tree of all pieces by character, with score and id where one ends.
        self.tree = {}
        for piece, (i, score) in self.pieces.items():
            branch = self.tree
            for c in piece[:-1]:
                branch = branch.setdefault(c, [-np.inf, -1, {}])[2]
            branch.setdefault(piece[-1], [0, 0, {}])[:2] = score, i
        # Where no piece has a space or a new line inside, none reaches over a
        # word's start, and words can be cut one by one.
        apart = not any(" " in p.lstrip(" ") or "\n" in p and len(p) > 1 for p in self.pieces)
        self.words = re.compile(r" *[^ \n]+| +|\n" if apart else r"[\s\S]+")
        self.memo = Memo(self._word)

    def best(self, text: str, start: int, stop: int) -> tuple[list[float], list[int], list[int]]:
        """Best scores from ``start`` to each position, by pieces that begin
        before ``stop``, and where each's last piece begins and its id (-1 for
        a character that no piece holds)."""
        size, tree, none = len(text), self.tree, -np.inf
        score, begin, last = [none] * (size + 1), [0] * (size + 1), [-1] * (size + 1)
        score[start] = 0.0
        for at in range(start, stop):
            base = score[at]
            if base == none:
                continue
            end = at + 1
            branch = tree.get(text[at])
            if (branch is None or branch[1] < 0) and base + self.unknown > score[end]:
                score[end], begin[end], last[end] = base + self.unknown, at, -1
            while branch:
                gain, piece, after = branch
                if base + gain > score[end]:
                    score[end], begin[end], last[end] = base + gain, at, piece
                if end == size:
                    break
                branch = after.get(text[end])
                end += 1
        return score, begin, last

    def trace(self, text: str, start: int, stop: int, end: int) -> tuple[float, bytes]:
        """Score and ids (32-bit) of the best cut from ``start`` to ``end``."""
        score, begin, last = self.best(text, start, stop)
        at, out = end, array("i")
        while at > start:
            if last[at] >= 0:
                out.append(last[at])
            else:
                # A character that no piece holds becomes its bytes.
                out.extend(self.bytes[b] for b in reversed(text[begin[at]:at].encode()))
            at = begin[at]
        out.reverse()
        return score[end], out.tobytes()

    def _word(self, word: str) -> tuple[float, bytes]:
        if len(word) <= CHUNK:
            return self.trace(word, 0, len(word), len(word))
        chunks = [(word[i:i + CHUNK], word[i + CHUNK:i + CHUNK + self.reach]) for i in range(0, len(word), CHUNK)]
        ways = route([self.transfer(*c) for c in chunks])
        parts = [self.chunk(*c, *way) for c, way in zip(chunks, ways, strict=True)]
        return 0.0, b"".join(parts)

    def encode(self, text: str) -> bytes:
        """Ids of a whole text that starts with a space, as 32-bit numbers."""
        memo = self.memo
        return b"".join([memo[w][1] for w in self.words.findall(text)])

    def _parts(self, text: str) -> tuple[int, int]:
        """The first and last start of a word past the reach of pieces that
        enter a chunk; equal to the chunk's length if there is none."""
        starts = [m.start() for m in self.words.finditer(text)]
        inner = [s for s in starts if s >= self.reach]
        return (inner[0], inner[-1]) if inner else (len(text), len(text))

    def transfer(self, text: str, ahead: str) -> np.ndarray:
        """Best scores from entering a chunk i characters late to leaving it j
        characters late, inside the text ahead."""
        size, full, m = len(text), text + ahead, self.reach
        first, last = self._parts(text)
        out = np.full((m, m), -np.inf)
        leave = lambda scores: np.array((scores + [-np.inf] * m)[size:size + m])
        if first == size:
            for i in range(min(m, size + 1)):
                out[i] = leave(self.best(full, i, size)[0])
        else:
            middle = sum(self.memo[w][0] for w in self.words.findall(text[first:last]))
            head = [self.best(text[:first], i, first)[0][first] for i in range(m)]
            out = np.add.outer(np.array(head) + middle, leave([-np.inf] * last + self.best(full[last:], 0, size - last)[0]))
        # A piece may reach over a short last chunk altogether.
        for i in range(size + 1, m):
            out[i, i - size] = 0.0
        return out

    def chunk(self, text: str, ahead: str, enter: int, leave: int) -> bytes:
        """Ids of the pieces that begin in a chunk."""
        size, full = len(text), text + ahead
        if enter >= size:
            return b""
        first, last = self._parts(text)
        if first == size:
            return self.trace(full, enter, size, size + leave)[1]
        return (self.trace(text[:first], enter, first, first)[1] + self.encode(text[first:last])
                + self.trace(full[last:], 0, size - last, size - last + leave)[1])


def shared_cutter(shared) -> Cutter:
    """The cutter of a broadcast vocabulary.  It stays with the vocabulary, so that a
    worker's next task knows the words of the last one."""
    vocabulary = shared.value
    if "cutter" not in vocabulary:
        vocabulary["cutter"] = Cutter(vocabulary)
    return vocabulary["cutter"]


def chunks_of(text: str, chunk: int, words: re.Pattern) -> list[tuple[int, int]]:
    """Where to cut a giant text: at the last start of a word within each chunk, or
    after a whole chunk inside a longer word."""
    borders, at = [0], 0
    while len(text) - at > chunk:
        starts = [m.start() for m in words.finditer(text, at, at + chunk + 1)]
        at = starts[-1] if starts[-1] > at else at + chunk
        borders.append(at)
    return list(zip(borders, [*borders[1:], len(text)]))


def combined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix of two neighbouring chunks from those of each."""
    return (a[:, :, None] + b[None]).max(1)


def route(matrices: list[np.ndarray]) -> list[tuple[int, int]]:
    """Where the best cut enters and leaves each chunk.  Halves are combined
    first, then each is routed between the borders found for it."""

    def between(part: list[np.ndarray], enter: int, leave: int) -> list[tuple[int, int]]:
        if len(part) == 1:
            return [(enter, leave)]
        half = len(part) // 2
        left, right = reduce(combined, part[:half]), reduce(combined, part[half:])
        border = int((left[enter] + right[:, leave]).argmax())
        return between(part[:half], enter, border) + between(part[half:], border, leave)

    return between(matrices, 0, 0)


def _lists(parts: list[bytes]) -> pa.ListArray:
    offsets = np.cumsum([0, *(len(p) // 4 for p in parts)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(parts), np.int32)))


def encode(docs: DataFrame, vocabulary: dict, chunk: int = CHUNK) -> DataFrame:
    """(doc_id, ids) of every row; repeated rows are encoded each.  Empty and
    null texts have no ids.  ``vocabulary`` comes from ``read_vocabulary``."""
    spark = docs.sparkSession
    small_batches(spark)
    shared = spark.sparkContext.broadcast(vocabulary)
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def whole(batches):
        cutter = shared_cutter(shared)
        for batch in slices(batches):
            ids = [cutter.encode(" " + t) if t else b"" for t in strings(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _lists(ids)], names=["doc_id", "ids"])

    short = rows.where(F.length("text") <= chunk).mapInArrow(whole, f"doc_id {kind}, ids array<int>")
    giant = rows.where(F.length("text") > chunk)

    def split(batches):
        cutter = shared_cutter(shared)
        for batch in slices(batches):
            for doc, text in zip(batch.column("doc_id"), strings(batch), strict=True):
                text, row = " " + text, uuid.uuid4().hex
                for part, (i, end) in enumerate(chunks_of(text, chunk, cutter.words)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([doc.as_py()], batch.column("doc_id").type), pa.array([row]), pa.array([part], pa.int32()),
                         pa.array([text[i:end]]), pa.array([text[end:end + cutter.reach]])],
                        names=["doc_id", "row", "part", "text", "ahead"])

    # Written once, so that the names of the rows stay what they are.
    chunks = staged(giant.mapInArrow(split, f"doc_id {kind}, row string, part int, text string, ahead string"), "chunks")
    dealt = chunks.repartition(F.xxhash64("row", "part"))

    def transfers(batches):
        cutter = shared_cutter(shared)
        for batch in batches:
            out = [cutter.transfer(t, a).tobytes() for t, a in zip(strings(batch), strings(batch, "ahead"), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("part"), pa.array(out, pa.binary())], names=["row", "part", "ways"])

    def routes(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("part")
        flat = [np.frombuffer(w) for w in frame["ways"]]
        ways = route([w.reshape(int(len(w) ** 0.5), -1) for w in flat])
        return pd.DataFrame({"row": frame["row"], "part": frame["part"],
                             "enter": [a for a, _ in ways], "leave": [b for _, b in ways]})

    def traces(batches):
        cutter = shared_cutter(shared)
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("text", "ahead", "enter", "leave")]
            ids = [cutter.chunk(*c) for c in zip(*columns, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("row"), batch.column("part"), _lists(ids)],
                                             names=["doc_id", "row", "part", "ids"])

    borders = (dealt.mapInArrow(transfers, "row string, part int, ways binary")
               .groupBy("row").applyInPandas(routes, "row string, part int, enter int, leave int"))
    traced = chunks.join(borders, ["row", "part"]).mapInArrow(traces, f"doc_id {kind}, row string, part int, ids array<int>")
    joined = traced.groupBy("row", "doc_id").agg(F.array_sort(F.collect_list(F.struct("part", "ids"))).alias("parts"))
    return short.unionByName(joined.select("doc_id", F.flatten("parts.ids").alias("ids")))


def decode(encoded: DataFrame, vocabulary: dict) -> DataFrame:
    """Add ``text`` to (doc_id, ids): exactly the text that was encoded."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches):
        table = {i: p.encode() for p, (i, _) in shared.value["pieces"].items()}
        table |= {i: bytes([b]) for b, i in shared.value["bytes"].items()}
        for batch in batches:
            lists = batch.column("ids")
            ends = np.cumsum([0, *lists.value_lengths().fill_null(0).to_pylist()]).tolist()
            parts = list(map(table.__getitem__, lists.flatten().to_numpy().tolist()))
            texts = [b"".join(parts[a:b])[1:].decode() for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "text"])

    return encoded.mapInArrow(run, StructType([*encoded.schema.fields, StructField("text", StringType())]))


def default_vocabulary() -> str:
    """The model file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
