"""Exact removal of long repeated byte strings with difference-cover suffix sorting.

Every byte that lies in a string of ``LENGTH`` bytes which also starts
somewhere else, in any document, is removed.

A corpus-wide suffix array is cut into independent blocks.  Each string of
``LENGTH`` bytes picks one of its ``ANCHOR``-byte windows, the one with the
lowest hash.  Equal strings pick equal windows, so strings can only repeat
among those with the same anchor.  Strings whose anchor occurs once are done.
The others form segments: runs of neighbouring strings with the same anchor.
Equal segments are sorted once, with their number of copies.

Each block sorts its suffixes by the difference-cover method: triples at two
thirds of the positions get names in sorted order, the names are sorted
recursively until they cover ``LENGTH`` bytes, and the remaining suffixes are
merged by their first byte and the rank of what follows.  Neighbours in that
order that agree in ``LENGTH`` bytes are repeats.

An anchor with more different segments than a block should hold, such as a
passage that very many documents quote, has no block.  Its strings are dealt
out one by one, by a digest of all their bytes, and counted.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeflow.llm.shared import read_table, small, stored

LENGTH = 200
ANCHOR = 64  # a power of two
WINDOWS = LENGTH - ANCHOR + 1  # anchors to pick from
BLOCK_BYTES = 1_000_000  # text that one task sorts at once, about
MIX = np.uint64(0x9E3779B97F4A7C15)


def _anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``ANCHOR`` bytes from each position, built by doubling."""
    codes, width, factor = data.astype(np.uint64) + np.uint64(1), 1, int(MIX)
    while width < ANCHOR:
        codes = codes[:-width] * np.uint64(factor) + codes[width:]
        width, factor = 2 * width, factor * factor % 2**64
    codes ^= codes >> np.uint64(32)
    codes *= np.uint64(0xD6E8FEB86659FD93)
    return codes ^ (codes >> np.uint64(32))


def segments(data: bytes) -> list[tuple[int, ...]]:
    """Runs of string starts with the same anchor: (anchor, digest, start, starts, anchors).

    ``digest`` identifies the bytes that the run's strings cover, and
    ``anchors`` counts how often they hold the anchor; in periodic text, that is
    more than once.
    """
    if len(data) < LENGTH:
        return []
    hashes = _anchor_hashes(np.frombuffer(data, np.uint8))
    least, width = hashes, 1
    while 2 * width <= WINDOWS:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[: len(hashes) - WINDOWS + 1], least[WINDOWS - width :])
    cuts = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    counts = np.diff(np.append(cuts, len(least)))
    found = []
    for start, count in zip(cuts.tolist(), counts.tolist()):
        part = data[start : start + count + LENGTH - 1]
        digest = int.from_bytes(blake2b(part, digest_size=8).digest(), "little", signed=True)
        anchors = np.count_nonzero(hashes[start : start + count + WINDOWS - 1] == least[start])
        found.append((int(least[start].view(np.int64)), digest, start, count, int(anchors)))
    return found


def _segments(texts: pa.Array) -> pa.Array:
    found = [segments((t.as_py() or "").encode()) for t in texts]
    names = ["anchor", "digest", "start", "starts", "anchors"]
    return pa.array(
        [[dict(zip(names, s)) for s in some] for some in found],
        pa.list_(pa.struct([(n, pa.int64() if n in names[:2] else pa.int32()) for n in names])),
    )


def suffix_ranks(values: np.ndarray, covered: int = 1) -> np.ndarray:
    """Rank of each suffix: how many suffixes are smaller.

    Suffixes are equal if they agree in ``LENGTH`` bytes; a value stands for
    ``covered`` bytes.  Values are positive and below 2**31.
    """
    n = len(values)
    s = np.concatenate([values, np.zeros(3, np.int64)])
    base = int(s.max()) + 1
    ones, twos = np.arange(1, n + 1, 3), np.arange(2, n + 1, 3)
    sample = np.concatenate([ones, twos])
    triples = _packed(s[sample], s[np.minimum(sample + 1, n)], base, s[np.minimum(sample + 2, n)], base)
    distinct, names = np.unique(triples, return_inverse=True)
    if len(distinct) < len(sample) and 3 * covered < LENGTH:
        names = suffix_ranks(np.concatenate([names[: len(ones)] + 1, [0], names[len(ones) :] + 1]), 3 * covered)
        names = np.delete(names, len(ones))
    rank = np.zeros(n + 3, np.int64)
    rank[sample] = names + 1
    top = int(rank.max()) + 1
    rest = np.arange(0, n, 3)
    ones, twos, sample = ones[ones < n], twos[twos < n], sample[sample < n]
    result = np.empty(n, np.int64)
    held = np.bincount(rank[sample])
    result[sample] = (np.cumsum(held) - held)[rank[sample]]
    # Suffixes at every third position against the others: by a byte and a sampled rank, or two bytes and one.
    after_one = s[:n] * top + rank[1 : n + 1]
    rest_less, ones_less, result[ones] = _less(after_one[rest], after_one[ones], result[ones])
    after_two = _packed(s[:n], s[1 : n + 1], base, rank[2 : n + 2], top)
    _, twos_less, result[twos] = _less(after_two[rest], after_two[twos], result[twos])
    result[rest] = rest_less + ones_less + twos_less
    return result


def _packed(a: np.ndarray, b: np.ndarray, base: int, c: np.ndarray, top: int) -> np.ndarray:
    """Numbers in the order of (a, b, c), for a and b below ``base`` and c below ``top``."""
    pairs = a * base + b
    if base * base * top >= 2**63:
        pairs = np.unique(pairs, return_inverse=True)[1]
    return pairs * top + c


def _less(a: np.ndarray, b: np.ndarray, so_far: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each of ``a`` how many of ``a`` and of ``b`` are less; ``so_far`` plus how many of ``a`` are less than ``b``."""
    keys = np.concatenate([a, b])
    order = np.argsort(keys)
    keys = keys[order]
    new = np.append(True, keys[1:] != keys[:-1])
    first = np.flatnonzero(new)[np.cumsum(new) - 1]  # equal keys have the same number below them
    of_a = np.append(0, np.cumsum(order < len(a)))
    below = np.empty((2, len(keys)), np.int64)
    below[0, order] = of_a[first]
    below[1, order] = first - of_a[first]
    return below[0, : len(a)], below[1, : len(a)], so_far + below[0, len(a) :]


def repeated_starts(texts: list[bytes], copies: np.ndarray) -> list[np.ndarray]:
    """For each text, which of its strings of ``LENGTH`` bytes occur elsewhere in the texts or in a copy."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    data = np.frombuffer(b"".join(texts), np.uint8)
    ranks = suffix_ranks(data.astype(np.int64) + 1)
    counts = lengths - LENGTH + 1
    before = np.cumsum(counts) - counts
    starts = np.repeat(np.cumsum(lengths) - lengths - before, counts) + np.arange(counts.sum())
    order = np.argsort(ranks[starts], kind="stable")
    at = starts[order]
    codes, width = np.append(data, np.zeros(8, np.uint8)).astype(np.uint64), 1
    while width < 8:
        codes = codes[:-width] | (codes[width:] << np.uint64(8 * width))
        width *= 2
    same = np.arange(len(at) - 1)
    for k in range(0, LENGTH, 8):
        same = same[codes[at[same] + k] == codes[at[same + 1] + k]]
    repeated = np.repeat(copies > 1, counts)
    repeated[order[same]] = True
    repeated[order[same + 1]] = True
    return np.split(repeated, before[1:])


def _runs(flags: np.ndarray) -> np.ndarray:
    """Start and end of each run of true values, one run per row."""
    return np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]))).reshape(-1, 2)


def _sort_block(rows: pa.Table) -> pa.Table:
    found = []
    for i, flags in enumerate(repeated_starts(rows["bytes"].to_pylist(), rows["copies"].to_numpy())):
        found += [(i, int(a), int(b)) for a, b in _runs(flags)]
    at = pa.array([i for i, _, _ in found], pa.int64())
    first = rows["first"].to_numpy()
    return pa.table(
        {
            "anchor": rows["anchor"].take(at),
            "digest": rows["digest"].take(at),
            "from": pa.array([int(first[i]) + a for i, a, _ in found], pa.int32()),
            "to": pa.array([int(first[i]) + b for i, _, b in found], pa.int32()),
        }
    )


def _strings(texts: pa.Array) -> pa.Array:
    """Digests of each text's strings of ``LENGTH`` bytes, in order."""
    found = []
    for t in texts:
        data = t.as_py()
        found.append([blake2b(data[i : i + LENGTH], digest_size=16).digest() for i in range(len(data) - LENGTH + 1)])
    return pa.array(found, pa.list_(pa.binary()))


def _ranges(starts: pa.Array) -> pa.Array:
    """Runs of neighbouring numbers in each list."""
    found = []
    for s in starts:
        at = np.sort(np.array(s.as_py(), np.int64))
        cuts = np.flatnonzero(np.diff(at) > 1) + 1
        found.append([{"from": int(r[0]), "to": int(r[-1]) + 1} for r in np.split(at, cuts)])
    return pa.array(found, pa.list_(pa.struct([("from", pa.int32()), ("to", pa.int32())])))


def _kept(texts: pa.Array, starts: pa.Array) -> pa.Array:
    """The bytes that stay and the removed spans, from ranges of starts of repeated strings."""
    kept, spans = [], []
    for t, ranges in zip(texts, starts):
        data = (t.as_py() or "").encode()
        removed = []
        for r in sorted((r["from"], r["to"] + LENGTH - 1) for r in ranges.as_py() or ()):
            if removed and r[0] <= removed[-1]["end"]:
                removed[-1]["end"] = max(removed[-1]["end"], r[1])
            else:
                removed.append({"start": r[0], "end": r[1]})
        cuts = [0, *(x for r in removed for x in (r["start"], r["end"])), len(data)]
        kept.append(b"".join(data[a:b] for a, b in zip(cuts[::2], cuts[1::2])))
        spans.append(removed)
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(spans, pa.list_(span))], ["kept", "spans"])


def _segment_texts(docs: DataFrame, different: DataFrame) -> DataFrame:
    """The bytes of each segment, fetched from its place."""
    places = different.groupBy("place.doc").agg(F.collect_list(F.struct("anchor", "digest", "place", "copies")).alias("all"))
    return (
        docs.select("doc", F.col("text").cast("binary").alias("data"))
        .dropDuplicates(["doc"])
        .join(places, "doc")
        .select("data", F.explode("all").alias("s"))
        .select(
            "s.anchor",
            "s.digest",
            "s.copies",
            F.lit(0).alias("first"),
            F.expr(f"substring(data, s.place.start + 1, s.place.starts + {LENGTH - 1})").alias("bytes"),
        )
    )


def _counted_repeats(texts: DataFrame) -> DataFrame:
    """``(anchor, digest, ranges)`` of repeated strings, by counting each string of the segments."""
    digests = F.arrow_udf(_strings, "array<binary>")
    strings = texts.select("anchor", "digest", "copies", F.posexplode(digests("bytes")).alias("at", "string"))
    strings = stored(strings, "strings")
    repeated = strings.groupBy("string").agg(F.sum("copies").alias("n")).where("n > 1").select("string")
    ranges = F.arrow_udf(_ranges, "array<struct<`from`:int,`to`:int>>")
    return (
        strings.join(small(stored(repeated, "repeated-strings")), "string")
        .groupBy("anchor", "digest")
        .agg(F.collect_list("at").alias("at"))
        .select("anchor", "digest", ranges("at").alias("ranges"))
    )


def drop_repeated_strings(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_bytes, kept, spans)`` for every row of ``docs``.

    ``kept`` holds the UTF-8 bytes that stay, end to end, and ``spans`` the byte
    ranges that go (end exclusive).  A null text counts as empty; texts shorter
    than ``LENGTH`` bytes stay whole.  Repeated rows are copies of each other,
    so their long texts go in every copy.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("doc"))
    of_text = F.arrow_udf(_segments, "array<struct<anchor:bigint,digest:bigint,start:int,starts:int,anchors:int>>")
    all_segments = stored(docs.select("doc", F.explode(of_text("text")).alias("s")).select("doc", "s.*"), "segments")
    anchors = all_segments.groupBy("anchor").agg(F.sum("anchors").alias("n")).where("n > 1").select("anchor")
    shared = stored(all_segments.join(small(stored(anchors, "anchors")), "anchor"), "shared-segments")

    # One copy of each different segment, fetched from one of its places.
    different = shared.groupBy("anchor", "digest").agg(
        F.min(F.struct("doc", "start", "starts")).alias("place"), F.count("*").alias("copies")
    )
    different = stored(different, "different-segments")
    sizes = different.groupBy("anchor").agg(F.sum(F.col("place.starts") + LENGTH).alias("bytes"))
    crowded = stored(sizes.where(F.col("bytes") > BLOCK_BYTES).select("anchor"), "crowded-anchors")
    n_crowded = crowded.count()
    others = different.join(small(crowded, n_crowded), "anchor", "left_anti") if n_crowded else different
    total = others.agg(F.sum(F.col("place.starts") + LENGTH)).first()[0] or 0
    block = F.pmod(F.xxhash64("anchor"), F.lit(total // BLOCK_BYTES + 1))
    repeats = (
        _segment_texts(docs, others)
        .groupBy(block.alias("block"))
        .applyInArrow(_sort_block, "anchor bigint, digest bigint, `from` int, `to` int")
        .groupBy("anchor", "digest")
        .agg(F.collect_list(F.struct("from", "to")).alias("ranges"))
    )
    if n_crowded:
        repeats = repeats.union(_counted_repeats(_segment_texts(docs, different.join(small(crowded, n_crowded), "anchor"))))
    starts = (
        shared.join(repeats, ["anchor", "digest"])
        .select("doc", "start", F.explode("ranges").alias("r"))
        .groupBy("doc")
        .agg(F.collect_list(F.struct((F.col("start") + F.col("r.from")).alias("from"), (F.col("start") + F.col("r.to")).alias("to"))).alias("starts"))
    )
    kept = F.arrow_udf(_kept, "struct<kept:binary,spans:array<struct<start:int,end:int>>>")
    return (
        docs.join(starts, "doc", "left")
        .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), kept("text", "starts").alias("k"))
        .select("doc_id", "n_bytes", "k.*")
    )


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of what stays."""
    return drop_repeated_strings(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
