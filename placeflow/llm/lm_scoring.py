"""Language-model scores: how probable is each text, learned from the corpus itself.

1. Spark counts the words of all training documents.
2. Each distinct word is cut into subwords once.  Weighted by the counts, that
   gives the corpus' table of which subword follows which.
3. A causal self-attention network (:mod:`placeflow.llm.attention_model`) is
   trained on all training documents.  Tasks train copies of it on their shares,
   and after each round the copies are averaged.  It mixes the table with tilted
   versions of itself.
4. Every document is scored whole, in overlapping windows.

A text is scored as its words with ASCII letters in lower case, then an end.
Beside the network's score stands a plain one from word frequencies, as a base.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placeflow.llm.attention_model import BATCH, BLOCK, STEPS, AttentionModel
from placeflow.llm.bpe import _gather
from placeflow.llm.shared import read_table, stored

END = b"\n"  # stands for the end of a text; no word holds white space
END_CLASS, OTHER_CLASS, CLASSES = 0, 1, 1024
WINDOW = 2 * BLOCK  # subwords that the network learns to predict at once
RUN_WINDOWS = 1_000  # windows that are dealt to a task together
ROUNDS = 4  # times that the copies of the network are averaged
KNOWN_WORDS = 200_000  # most frequent words, whose counts travel with the tasks; a join finds the others'
CACHED_WORDS = 400_000  # words that a task remembers; the memory is emptied beyond
PIECE = 1 << 20  # bytes of a text handled at once; the next piece starts without context
WORD_CHARS = 1_000  # longer words are cut into subwords in parts of this length
BLOCKS = 256  # windows that go through the network together
SPACE = re.compile(rb"[ \t-\r]")


def _pieces(text: bytes | None) -> Iterator[bytes]:
    """The text, cut at white space into pieces of bounded size."""
    text, at = (text or b""), 0
    while len(text) - at > PIECE and (space := SPACE.search(text, at + PIECE)):
        yield text[at : space.start()]
        at = space.start()
    yield text[at:]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def counted() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(count), pa.binary()), pa.array(list(count.values()), pa.int64())], names=["word", "n"]
        )

    count: Counter[bytes] = Counter()
    for batch in batches:
        for text in batch["text"]:
            for piece in _pieces(text.as_py()):
                count.update(piece.lower().split())
            count[END] += 1
            if len(count) > CACHED_WORDS:
                yield counted()
                count.clear()
    yield counted()


class Subwords:
    """Subword ids of single words by a sentencepiece model."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self.size = self.model.get_piece_size() + 1
        self.end = self.size - 1

    def encode(self, words: list[bytes]) -> list[list[int]]:
        texts = [w.decode("utf-8", "replace") for w in words]
        found = self.model.encode([t[:WORD_CHARS] for t in texts], num_threads=1)
        for i, t in enumerate(texts):
            for at in range(WORD_CHARS, len(t), WORD_CHARS):
                found[i] += self.model.encode(t[at : at + WORD_CHARS])
            if words[i] == END:
                found[i] = [self.end]
            elif not found[i]:
                found[i] = [self.model.unk_id()]
        return found


def _pairs(subwords: Subwords):
    """How often a subword follows another within words; the end id stands before and after each word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.filter(pc.not_equal(batch["word"], pa.scalar(END, pa.binary())))
            ids = [[subwords.end, *w, subwords.end] for w in subwords.encode(_values(rows["word"]))]
            flat = np.fromiter(chain.from_iterable(ids), np.int64)
            length = np.fromiter(map(len, ids), np.int64)
            inside = np.ones(len(flat), bool)
            inside[np.cumsum(length) - 1] = False
            inside = np.flatnonzero(inside)
            pairs, at = np.unique(flat[inside] * subwords.size + flat[inside + 1], return_inverse=True)
            n = np.bincount(at, np.repeat(rows["n"].to_numpy(), length - 1), len(pairs)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(pairs // subwords.size), pa.array(pairs % subwords.size), pa.array(n)], names=["a", "b", "n"]
            )

    return count


class CorpusModel:
    """What a task needs to score texts: word counts, subword classes and the network."""

    def __init__(self, subwords: Subwords, known: dict[bytes, int], classes: np.ndarray, share: np.ndarray):
        self.subwords, self.known, self.classes, self.share = subwords, known, classes, np.log10(share)
        self.network: AttentionModel | None = None
        self._forget()

    def _forget(self) -> None:
        self.words: dict[bytes, int] = {}
        self.names: list[bytes] = []
        self.ends, self.flat = np.zeros(1, np.int64), np.empty(0, np.int16)
        self.counts, self.within = np.empty(0, np.int64), np.empty(0)

    def look_up(self, words: list[bytes]) -> np.ndarray:
        """Numbers of distinct words in this table, which keeps classes, counts and what classes leave open."""
        if len(self.words) > CACHED_WORDS:
            self._forget()
        found = np.array([self.words.get(w, -1) for w in words], np.int64)
        if len(missing := np.flatnonzero(found < 0)):
            new = [words[i] for i in missing.tolist()]
            ids = self.subwords.encode(new)
            flat = np.fromiter(chain.from_iterable(ids), np.int64)
            ends = np.cumsum(np.fromiter(map(len, ids), np.int64))
            found[missing] = np.arange(len(self.names), len(self.names) + len(new))
            self.words.update(zip(new, found[missing].tolist()))
            self.names += new
            self.ends = np.append(self.ends, ends + len(self.flat))
            self.flat = np.append(self.flat, self.classes[flat])
            self.within = np.append(self.within, np.add.reduceat(self.share[flat], np.append(0, ends[:-1])))
            self.counts = np.append(self.counts, [self.known.get(w, -1) for w in new])
        return found

    def score(self, classes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """log10 of each text's probability; ``classes`` holds the texts end to end."""
        blocks = -(-lengths // BLOCK)
        begin = np.cumsum(blocks) - blocks
        first = np.zeros(blocks.sum(), bool)
        first[begin[lengths > 0]] = True
        before = np.cumsum(lengths) - lengths
        place = np.repeat(begin * BLOCK - before, lengths) + np.arange(len(classes))
        y = np.zeros(len(first) * BLOCK, np.int16)
        y[place] = classes
        x = np.append(np.int16(END_CLASS), y[:-1])
        x[begin[lengths > 0] * BLOCK] = END_CLASS
        x, y = x.reshape(-1, BLOCK), y.reshape(-1, BLOCK)
        found = np.empty(y.shape, np.float32)
        for at in range(0, len(y), BLOCKS):
            context = min(at, 1)  # the block before the first one, whose own result is dropped
            some = slice(at - context, at + BLOCKS)
            found[at : at + BLOCKS] = self.network.probability(x[some], y[some], first[some])[context:]
        return np.bincount(np.repeat(np.arange(len(lengths)), lengths), np.log10(found.ravel()[place]), len(lengths))


def _values(words: pa.Array) -> list[bytes]:
    return words.to_numpy(zero_copy_only=False).tolist()  # many times faster than to_pylist


def _split(pieces: list[bytes], ends: np.ndarray) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Distinct words of some pieces in lower case, the place of each word among them, and how many each piece has.

    A piece that ``ends`` its text has an end as its last word.
    """
    words = pc.ascii_split_whitespace(pc.ascii_lower(pa.array(pieces, pa.binary()).view(pa.string())))
    piece, words = pc.list_parent_indices(words), words.flatten()
    real = pc.greater(pc.binary_length(words), 0)  # white space at either end of a piece leaves an empty one
    lengths = np.bincount(piece.filter(real).to_numpy(), minlength=len(pieces))
    found = words.filter(real).dictionary_encode()
    distinct = _values(found.dictionary.view(pa.binary()))
    at = np.insert(found.indices.to_numpy(), np.cumsum(lengths)[ends], len(distinct))
    return [*distinct, END], at, lengths + ends


def _slices(texts: pa.Array) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray, int]]:
    """Words of some pieces as by :func:`_split`, and the row that each belongs to, counted from the last value."""
    some, ends, rows, size, start = [], [], [], 0, 0
    for row, text in enumerate(texts):
        pieces = list(_pieces(text.as_py()))
        for i, piece in enumerate(pieces):
            some.append(piece)
            ends.append(i == len(pieces) - 1)
            rows.append(row - start)
            size += len(piece)
            if size > PIECE:
                yield *_split(some, np.array(ends)), np.array(rows), start
                some, ends, rows, size, start = [], [], [], 0, row
    if rows:
        yield *_split(some, np.array(ends)), np.array(rows), start


MEASURES = "n_tokens: bigint, n_known: bigint, base: double, score: double, rare: array<struct<word: binary, n: bigint>>"


def _measured(text: Column, model: CorpusModel, total: float) -> Column:
    """Counts and scores of a text, apart from the words whose counts a join has to find (``rare``)."""

    @F.arrow_udf(f"struct<{MEASURES}>")
    def measure(texts: pa.Array) -> pa.Array:
        n_tokens, n_known = np.zeros((2, len(texts)), np.int64)
        base, score = np.zeros((2, len(texts)))
        rare_rows, rare_words, rare_counts = [], [], []
        for words, at, lengths, rows, start in _slices(texts):
            at = model.look_up(words)[at]
            row = np.repeat(rows, lengths)
            size = rows[-1] + 1
            here = slice(start, start + size)
            count = model.counts[at]
            n_tokens[here] += np.bincount(row, minlength=size)
            n_known[here] += np.bincount(row[count > 0], minlength=size)
            logs = np.where(count > 0, np.log10((np.maximum(count, 0) + 0.5) / total), 0.0)
            base[here] += np.bincount(row, logs, size)
            subwords = model.ends[at + 1] - model.ends[at]
            piece = np.repeat(np.arange(len(rows)), lengths)
            of_piece = np.bincount(piece, subwords, len(rows)).astype(np.int64)
            scores = model.score(_gather(model.flat, model.ends, at), of_piece)
            scores += np.bincount(piece, model.within[at], len(rows))
            score[here] += np.bincount(rows, scores, size)
            rare = count < 0
            pairs, n = np.unique(row[rare] * len(model.names) + at[rare], return_counts=True)
            rare_rows += (pairs // len(model.names) + start).tolist()
            rare_words += [model.names[i] for i in (pairs % len(model.names)).tolist()]
            rare_counts += n.tolist()
        ends = np.cumsum(np.append(0, np.bincount(np.array(rare_rows, np.int64), minlength=len(texts))))
        pairs = pa.StructArray.from_arrays(
            [pa.array(rare_words, pa.binary()), pa.array(rare_counts, pa.int64())], names=["word", "n"]
        )
        return pa.StructArray.from_arrays(
            [*map(pa.array, (n_tokens, n_known, base, score)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)],
            names=["n_tokens", "n_known", "base", "score", "rare"],
        )

    return measure(text)


def _runs(model: CorpusModel):
    """Classes of all texts end to end, in runs of whole windows; a run begins with the class before it."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def run(classes: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([classes.astype(np.int16).tobytes()], pa.binary())], ["classes"])

        rest = np.array([END_CLASS], np.int16)
        for batch in batches:
            for words, at, *_ in _slices(batch["text"]):
                at = model.look_up(words)[at]
                rest = np.append(rest, _gather(model.flat, model.ends, at))
                whole = (len(rest) - 1) // WINDOW
                for first in range(0, whole, RUN_WINDOWS):
                    yield run(rest[first * WINDOW : min(first + RUN_WINDOWS, whole) * WINDOW + 1])
                rest = rest[whole * WINDOW :]
        if len(rest) > 1:
            yield run(np.resize(rest, WINDOW + 1))  # repeated to fill a window

    return cut


def _trained(network: AttentionModel, steps: int, done: float, share: float):
    """A copy of the network trained on all runs of a task, and how many windows these have."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = [np.frombuffer(r, np.int16) for batch in batches for r in batch["classes"].to_pylist()]
        if runs:
            windows = np.concatenate([np.lib.stride_tricks.sliding_window_view(r, WINDOW + 1)[::WINDOW] for r in runs])
            network.train(windows, steps, done, share)
            found = [pa.array([len(windows)]), pa.array([network.weights().tobytes()], pa.binary())]
            yield pa.RecordBatch.from_arrays(found, ["n", "weights"])

    return train


def _train(network: AttentionModel, runs: DataFrame, steps: int) -> None:
    """Train on all ``runs``, in as many tasks as keep each one's share at about ``steps`` batches."""
    windows = runs.agg(F.sum(F.octet_length("classes") - 2)).first()[0] or 0
    tasks = windows // (2 * WINDOW * BATCH * max(steps, 1)) + 1
    rounds = ROUNDS if tasks > 1 else 1
    for number in range(rounds):
        some = runs.where(F.pmod(F.xxhash64("row"), F.lit(rounds)) == number).select("classes").repartition(tasks)
        train = _trained(network, -(-steps // rounds), number / rounds, 1 / rounds)
        total, n = (
            some.mapInArrow(train, "n bigint, weights binary")
            .rdd.map(lambda r: (r.n * np.frombuffer(r.weights, np.float32).astype(float), r.n))
            .treeAggregate((0.0, 0), _added, _added)
        )
        if n:
            network.take(total / n)
    network.finish()


def _added(a: tuple, b: tuple) -> tuple:
    return a[0] + b[0], a[1] + b[1]


def _count_table(pairs: pa.Table, classes: int) -> np.ndarray:
    table = np.zeros((classes, classes))
    table[pairs["a"].to_numpy(), pairs["b"].to_numpy()] = pairs["n"].to_numpy()
    return table


def _follows(pairs: np.ndarray, texts: int) -> np.ndarray:
    """Probability of each class after each other one, from pairs within words and the number of texts.

    ``pairs`` has the end class before and after each word.  After a word comes
    the first subword of any other word, or the end of the text.
    """
    first = pairs[END_CLASS].copy()
    first[END_CLASS] = texts
    first = (first + 1e-3) / (first + 1e-3).sum()
    inside, last = pairs.copy(), pairs[:, END_CLASS].copy()
    inside[:, END_CLASS] = 0
    inside[END_CLASS], last[END_CLASS] = 0, 1
    often = pairs.sum(0) + 0.5
    table = inside + last[:, None] * first + 2 * often / often.sum()
    return table / table.sum(1, keepdims=True)


def learn(docs: DataFrame, vocabulary: str, steps: int = STEPS) -> tuple[CorpusModel, DataFrame]:
    """The model of the texts in ``docs``, and the table (word, n) of all their words.

    What travels to the tasks is bounded: ``KNOWN_WORDS`` counts, a table of
    ``CLASSES`` squared and the network.
    """
    texts = docs.select(F.col("text").cast("binary").alias("text"))
    words = texts.mapInArrow(_count_words, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    words = stored(words, "word-counts")
    subwords = Subwords(vocabulary)
    pairs = words.mapInArrow(_pairs(subwords), "a bigint, b bigint, n bigint")
    pairs = stored(pairs.groupBy("a", "b").agg(F.sum("n").alias("n")), "subword-pairs")

    often = np.zeros(subwords.size)
    per_subword = pairs.groupBy("b").agg(F.sum("n").alias("n")).toArrow()
    often[per_subword["b"].to_numpy()] = per_subword["n"].to_numpy()
    often[subwords.end] = 0
    top = np.argsort(-often, kind="stable")[: CLASSES - 2]
    classes = np.full(subwords.size, OTHER_CLASS, np.int16)
    classes[top] = np.arange(2, len(top) + 2)
    classes[subwords.end] = END_CLASS
    other = classes == OTHER_CLASS
    share = np.where(other, (often + 0.5) / (often[other] + 0.5).sum(), 1.0)

    known = words.orderBy(F.desc("n"), "word").limit(KNOWN_WORDS).toArrow()
    known = dict(zip(known["word"].to_pylist(), known["n"].to_pylist()))
    n_texts = words.where(F.col("word") == F.lit(END)).agg(F.sum("n")).first()[0] or 0
    model = CorpusModel(subwords, known, classes, share)

    named = docs.sparkSession.createDataFrame(pa.table({"id": np.arange(subwords.size), "class": classes}))
    by_class = (
        pairs.join(F.broadcast(named.toDF("a", "class_a")), "a")
        .join(F.broadcast(named.toDF("b", "class_b")), "b")
        .groupBy(F.col("class_a").alias("a"), F.col("class_b").alias("b"))
        .agg(F.sum("n").alias("n"))
    )
    model.network = AttentionModel(_follows(_count_table(by_class.toArrow(), CLASSES), n_texts))
    runs = texts.mapInArrow(_runs(model), "classes binary").withColumn("row", F.monotonically_increasing_id())
    _train(model.network, stored(runs, "subword-runs"), steps)
    model._forget()
    return model, words


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for evaluation: a fixed fifth, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 1, F.lit(False))


def score_documents(
    docs: DataFrame, training: DataFrame, vocabulary: str | None = None, steps: int = STEPS
) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.

    The model learns from the texts of ``training``.  Tokens are words and one
    end per text; ``n_known`` of them occur in the training texts, which have
    ``train_tokens``.  Both scores are log10 of the text's probability: ``score``
    by the network, ``base_score`` by smoothed word frequencies.

    Null and empty texts consist of an end only.  Repeated rows and null ids stay;
    other columns are ignored.  Without training texts, every word is unknown and
    the network stays as it began.  ``vocabulary`` is a sentencepiece
    model, ``steps`` how many batches a task trains the network on, about.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, words = learn(training, vocabulary, steps)
    distinct, tokens = words.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    total = tokens + 0.5 * (distinct + 1)
    measured = stored(
        docs.select("doc_id", _measured(F.col("text").cast("binary"), model, total).alias("m"))
        .select("doc_id", "m.*")
        .withColumn("row", F.monotonically_increasing_id()),
        "measured-texts",
    )
    rare = (
        measured.select("row", F.explode("rare").alias("r"))
        .select("row", F.col("r.word").alias("word"), F.col("r.n").alias("times"))
        .join(words, "word", "left")
        .groupBy("row")
        .agg(
            F.sum(F.when(F.col("n") > 0, F.col("times"))).alias("more_known"),
            F.sum(F.col("times") * F.log10((F.coalesce("n", F.lit(0)) + 0.5) / total)).alias("more_base"),
        )
    )
    return measured.join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"),
        "score",
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's scores; evaluation documents take no part in what is learned."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scores = score_documents(docs, docs.where(~held_out(F.col("doc_id"))))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), *scores.columns[1:])
