"""Byte-level BPE encoding and decoding with batched numpy merge rounds.

The vocabulary comes from a ``tokenizers`` JSON file (byte-level pre-tokenizer
without prefix space).  It is read once where the job starts and travels to
the tasks with the function, so executors need no copy of the file.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placeflow.llm.shared import in_slices, read_table

# The byte-level pre-tokenizer's split pattern.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
SLICE_CHARS = 1 << 20  # text handled at once, to bound the memory of a task
CACHED_WORDS = 100_000  # words remembered between batches; the memory is emptied beyond


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteBPE:
    """A byte-level BPE vocabulary that encodes many words at a time."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters = _byte_letters()
        vocab = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        text = {i: bytes(letters[c] for c in token) for token, i in vocab.items() if token not in self.special}
        text |= {i: s.encode() for s, i in self.special.items()}
        self.size = max(text) + 1
        self.token_bytes = np.frombuffer(b"".join(text.get(i, b"") for i in range(self.size)), np.uint8)
        self.token_ends = np.cumsum([0, *(len(text.get(i, b"")) for i in range(self.size))])
        self.byte_ids = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.byte_ids[byte] = vocab[letter]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.pair_keys = keys[order]
        self.pair_ranks = order.astype(np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)  # by rank
        self._forget()

    def _forget(self) -> None:
        self.words = {s: i for i, s in enumerate(self.special)}
        self.ids = np.array([*self.special.values()], np.int64)
        self.ends = np.arange(len(self.special) + 1)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of non-empty words, end to end, and where each word's ids start and end.

        All words' symbols lie in one array.  Every round looks up the rank of
        each neighbouring pair by binary search over the sorted pair keys and
        merges, in every word, the occurrences of its lowest-ranked pair from
        left to right.  A word without any known pair leaves the rounds.
        """
        raw = [w.encode("utf-8", "surrogatepass") for w in words]
        symbols = self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
        word = np.repeat(np.arange(len(raw)), [len(r) for r in raw])
        none = len(self.merged)
        done_symbols, done_words = [], []
        while len(symbols):
            keys = symbols[:-1] * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.pair_keys, keys), none - 1)
            known = (self.pair_keys[at] == keys) & (word[:-1] == word[1:])
            rank = np.append(np.where(known, self.pair_ranks[at], none), none)
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lengths = np.diff(np.append(first, len(word)))
            lowest = np.minimum.reduceat(rank, first)
            open_ = np.repeat(lowest < none, lengths)
            done_symbols.append(symbols[~open_])
            done_words.append(word[~open_])
            hits = np.flatnonzero((rank == np.repeat(lowest, lengths)) & open_)
            # Of overlapping hits, such as in "aaaa", every second one merges.
            run_start = np.append(True, np.diff(hits) != 1)
            in_run = np.arange(len(hits)) - np.flatnonzero(run_start)[np.cumsum(run_start) - 1]
            hits = hits[in_run % 2 == 0]
            symbols[hits] = self.merged[rank[hits]]
            open_[hits + 1] = False
            symbols, word = symbols[open_], word[open_]
        symbols, word = np.concatenate([*done_symbols, symbols]), np.concatenate([*done_words, word])
        order = np.argsort(word, kind="stable")
        ends = np.cumsum(np.append(0, np.bincount(word, minlength=len(raw))))
        return symbols[order], ends

    def _split(self, text: str) -> list[str]:
        if not any(s in text for s in self.special):
            return WORDS.findall(text)
        found = []
        for part in re.split("(" + "|".join(map(re.escape, self.special)) + ")", text):
            found += [part] if part in self.special else WORDS.findall(part)
        return found

    def encode(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts, end to end, and where each text's ids start and end."""
        ids, ends = [np.empty(0, np.int32)], [0]
        for some in _slices(texts):
            split = [self._split(t) for t in some]
            if len(self.words) > CACHED_WORDS:
                self._forget()
            if new := list(set().union(*split) - self.words.keys()):
                more, at = self.encode_words(new)
                self.words.update(zip(new, range(len(self.words), len(self.words) + len(new))))
                self.ends = np.append(self.ends, at[1:] + len(self.ids))
                self.ids = np.append(self.ids, more)
            for words in split:
                w = np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))
                ids.append(_gather(self.ids, self.ends, w).astype(np.int32))
                ends.append(ends[-1] + len(ids[-1]))
        return np.concatenate(ids), np.array(ends)

    def decode(self, ids: np.ndarray) -> str:
        """Text of the ids; bytes that are not UTF-8 become U+FFFD, ids out of range nothing."""
        ids = ids[(ids >= 0) & (ids < self.size)]
        return _gather(self.token_bytes, self.token_ends, ids).tobytes().decode("utf-8", "replace")


def _slices(texts: Iterable[str]) -> Iterator[list[str]]:
    some, chars = [], 0
    for t in texts:
        some.append(t)
        chars += len(t)
        if chars >= SLICE_CHARS:
            yield some
            some, chars = [], 0
    if some:
        yield some


def _gather(values: np.ndarray, ends: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """``values[ends[r]:ends[r + 1]]`` for each run r, end to end."""
    starts, lengths = ends[runs], ends[runs + 1] - ends[runs]
    before = np.cumsum(lengths) - lengths
    return values[np.repeat(starts - before, lengths) + np.arange(lengths.sum())]


def bpe_encode(text: Column, bpe: ByteBPE) -> Column:
    """Token ids of a text column as ``array<int>``; a null text has none (an empty array)."""

    def encode(texts: pa.Array) -> pa.Array:
        return _encoded(texts, bpe)

    return F.arrow_udf(in_slices(encode), "array<int>")(text)


def _encoded(texts: pa.Array, bpe: ByteBPE) -> pa.ListArray:
    ids, ends = bpe.encode(t.as_py() or "" for t in texts)  # one slice at a time becomes Python text
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))


def bpe_recode(text: Column, bpe: ByteBPE) -> Column:
    """Token ids of a text column and the text that they stand for, as ``struct<ids, decoded>``.

    The text is encoded once; two separate columns would each encode it.
    """

    def recode(texts: pa.Array) -> pa.Array:
        ids = _encoded(texts, bpe)
        decoded = pa.array((bpe.decode(_ids(a)) for a in ids), pa.string())
        return pa.StructArray.from_arrays([ids, decoded], names=["ids", "decoded"])

    return F.arrow_udf(in_slices(recode), "struct<ids: array<int>, decoded: string>")(text)


def bpe_decode(ids: Column, bpe: ByteBPE) -> Column:
    """Text of an ``array<int>`` column of token ids; null ids give an empty text."""

    @F.arrow_udf("string")
    def decode(arrays: pa.Array) -> pa.Array:
        return pa.array((bpe.decode(_ids(a)) for a in arrays), pa.string())

    return decode(ids)


def _ids(array: pa.ListScalar) -> np.ndarray:
    if array.values is None:
        return np.empty(0, np.int64)
    return array.values.drop_null().to_numpy().astype(np.int64)


def default_vocabulary() -> str:
    """``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``docs`` with the column ``ids``: each whole text's token ids.

    All columns and rows stay, repeated ones too; a column that is already
    named ``ids`` is replaced.  Null and empty texts have no ids.
    """
    return docs.withColumn("ids", bpe_encode(F.col("text"), ByteBPE(vocabulary or default_vocabulary())))


def decode_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``docs`` with the column ``decoded``: the text that each row's ``ids`` stand for."""
    return docs.withColumn("decoded", bpe_decode(F.col("ids"), ByteBPE(vocabulary or default_vocabulary())))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: token count, and digests of its ids and of the text decoded from them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    recoded = docs.select("doc_id", bpe_recode(F.col("text"), ByteBPE(default_vocabulary())).alias("r"))
    return recoded.select(
        "doc_id",
        F.size("r.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("r.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("r.decoded", 256).alias("decoded_sha256"),
    )
