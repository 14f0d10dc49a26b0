"""Removal of repeated and nearly repeated lines across documents.

Lines are compared as sets of character shingles.  MinHash signatures put
similar lines into common buckets with high recall, the exact Jaccard
similarity of each bucket's lines to its first and last one is checked, and
distributed union-find joins what is similar.  Where that leaves a bucket's
lines in several groups, lines of different groups are compared with each
other too.  Of each group the first line stays, in the order of doc_id and
position.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placeflow.llm.document_join import links_in_groups
from placeflow.llm.shared import connected_components, in_slices, read_table, small, stored

SHINGLE = 8  # bytes of a shingle; a power of two
BANDS = 8
ROWS = 4  # minima in a band
SIMILARITY = 0.8

FACTORS = np.random.default_rng(7).integers(1, 2**31, BANDS * ROWS).astype(np.uint32) * np.uint32(2) + np.uint32(1)
SLICE_BYTES = 1 << 17  # bytes of lines hashed at once, so that they stay in the processor's cache


def _shingle_codes(data: np.ndarray) -> np.ndarray:
    """A 64-bit number for each run of ``SHINGLE`` bytes that starts in ``data``: the bytes themselves."""
    codes, width = data.astype(np.uint64), 1
    while width < SHINGLE:
        codes = codes[:-width] | (codes[width:] << np.uint64(8 * width))
        width *= 2
    return codes


def line_signatures(lines: list[bytes]) -> np.ndarray:
    """One row per line with a number for each band; similar lines agree in some of them.

    A line shorter than a shingle counts as one shingle, filled with zero bytes.
    """
    bands = np.zeros((len(lines), BANDS), np.uint64)
    lines = [x.ljust(SHINGLE, b"\0") for x in lines]
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    slices = np.cumsum(lengths) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(slices)) + 1), len(lines)] if lines else []
    for a, b in zip(cuts, cuts[1:]):
        codes = _shingle_codes(np.frombuffer(b"".join(lines[a:b]), np.uint8))
        codes = ((codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype(np.uint32)
        ends = np.cumsum(lengths[a:b])
        # Shingles that run into the next line form runs of their own, which are left out.
        runs = np.stack([ends - lengths[a:b], ends - SHINGLE + 1], axis=1).ravel()[:-1]
        mixed = np.empty_like(codes)
        for k, factor in enumerate(FACTORS):
            np.multiply(codes, factor, out=mixed)
            band = bands[a:b, k // ROWS]
            band += np.minimum.reduceat(mixed, runs)[::2]
            band *= np.uint64(0x9E3779B97F4A7C15)
    bands += np.arange(BANDS, dtype=np.uint64)  # bands never agree with one another
    return bands.view(np.int64)


def _shingle_set(line: str) -> np.ndarray:
    return np.unique(_shingle_codes(np.frombuffer(line.encode().ljust(SHINGLE, b"\0"), np.uint8)))


def jaccard(a: str, b: str) -> float:
    """Similarity of two lines' shingle sets."""
    x, y = _shingle_set(a), _shingle_set(b)
    both = len(np.unique(np.concatenate([x, y])))
    return (len(x) + len(y) - both) / both


def _line_digests(texts: pa.Array) -> pa.Array:
    """Position, digest and bands of every line that is not blank."""
    places, lines, ends = [], [], [0]
    for t in texts:
        for i, x in enumerate((t.as_py() or "").split("\n")):
            if x := x.strip():
                places.append(i)
                lines.append(x.encode())
        ends.append(len(lines))
    digests = [int.from_bytes(blake2b(x, digest_size=8).digest(), "little", signed=True) for x in lines]
    starts = pa.array(np.arange(len(lines) + 1) * BANDS, pa.int32())
    bands = pa.ListArray.from_arrays(starts, pa.array(line_signatures(lines).ravel()))
    found = [pa.array(places, pa.int32()), pa.array(digests, pa.int64()), bands]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(found, ["at", "digest", "bands"]))


def _similarity(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array((jaccard(x.as_py(), y.as_py()) for x, y in zip(a, b)), pa.float64())


def _tokens(lines: pa.Array) -> pa.Array:
    return pa.array((_shingle_set(x.as_py()).tobytes() for x in lines), pa.binary())


def _without(texts: pa.Array, removed: pa.Array) -> pa.Array:
    """Texts without the lines at the given positions."""
    out = []
    for t, gone in zip(texts, removed):
        text, gone = t.as_py(), {*(gone.as_py() or ())}
        out.append("\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone) if gone else text)
    return pa.array(out, pa.string())


def _similar_classes(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """``(digest, component)`` for lines that differ from a similar one."""
    banded = lines.select("digest", F.explode("bands").alias("band"))
    ends = banded.groupBy("band").agg(F.min("digest").alias("first"), F.max("digest").alias("last"))
    ends = stored(ends.where("first < last"), "line-bands")
    links = (
        banded.join(small(ends), "band")
        .select("digest", F.explode(F.array("first", "last")).alias("other"))
        .where("digest != other")
        .select(F.greatest("digest", "other").alias("a"), F.least("digest", "other").alias("b"))
        .distinct()
    )
    links = stored(links, "line-links")
    # Texts of the linked lines only, each taken from one place where it occurs.
    wanted = stored(links.select(F.explode(F.array("a", "b")).alias("digest")).distinct(), "linked-lines")
    n_wanted = wanted.count()
    places = (
        lines.select("digest", "doc", "at")
        .join(small(wanted, n_wanted), "digest")
        .groupBy("digest")
        .agg(F.min(F.struct("doc", "at")).alias("place"))
        .groupBy("place.doc")
        .agg(F.collect_list(F.struct("place.at", "digest")).alias("places"))
    )
    texts = (
        docs.select(F.col("_doc").alias("doc"), F.split("text", "\n", -1).alias("all"))
        .join(small(places, n_wanted), "doc")
        .select(F.explode(F.transform("places", lambda p: F.struct(p["digest"], F.get("all", p["at"])))).alias("p"))
        .toDF("p")
        .select("p.*")
        .toDF("digest", "line")
        .select("digest", F.trim("line").alias("line"))
        .dropDuplicates(["digest"])
    )
    texts = stored(texts, "line-texts")
    verified = (
        links.join(texts.toDF("a", "line_a"), "a")
        .join(texts.toDF("b", "line_b"), "b")
        .where(F.arrow_udf(_similarity, "double")("line_a", "line_b") >= SIMILARITY)
        .select("a", "b")
    )
    verified = stored(verified, "similar-lines")
    near = connected_components(verified, "near-lines").toDF("digest", "known")
    # Lines between a bucket's ends have not been compared with each other yet.
    between = banded.join(small(ends), "band").where("digest != first and digest != last").select("band", "digest")
    between = between.distinct().join(small(stored(near, "near-line-classes")), "digest", "left")
    between = stored(between.withColumn("known", F.coalesce("known", "digest")), "lines-between")
    several = between.groupBy("band").agg(F.min("known").alias("a"), F.max("known").alias("b")).where("a < b")
    members = (
        between.join(small(stored(several.select("band"), "open-bands")), "band")
        .join(texts.select("digest", F.octet_length("line").alias("size")), "digest")
        .select(F.col("digest").alias("id"), F.col("band").alias("group"), "size", "known")
    )
    members = stored(members, "open-lines")
    tokens = F.arrow_udf(in_slices(_tokens), "binary")
    more = links_in_groups(members, texts.toDF("id", "text"), tokens, round(100 * SIMILARITY))
    return connected_components(verified.union(more), "line-components").toDF("digest", "component")


def dedup_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with every line that repeats an earlier one removed from ``text``.

    Lines repeat when they are equal but for outer white space, or when their
    similarity is at least ``SIMILARITY``; blank lines stay.  All rows and
    columns stay, and a text may end up empty.  The column ``n_removed`` is
    added, or replaced.  Null texts stay null.  Rows with the same doc_id and
    text count as one document, and keep the same lines.
    """
    digests = F.arrow_udf(in_slices(_line_digests), "array<struct<at:int,digest:bigint,bands:array<bigint>>>")
    without = F.arrow_udf(_without, "string")
    docs = docs.withColumn("_doc", F.xxhash64("doc_id", "text"))
    lines = stored(
        docs.select("doc_id", F.col("_doc").alias("doc"), F.explode(digests("text")).alias("line")).select(
            "doc_id", "doc", "line.*"
        ),
        "lines",
    )
    classes = _similar_classes(lines, docs)
    grouped = lines.drop("bands").join(small(stored(classes, "line-classes")), "digest", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "digest"))
    place = F.struct("doc_id", "doc", "at")
    first = (
        grouped.groupBy("component")
        .agg(F.min(place).alias("first"), F.max(place).alias("last"))
        .where("first != last")
        .select("component", "first")
    )
    removed = (
        grouped.join(small(stored(first, "first-lines")), "component")
        .where(~place.eqNullSafe(F.col("first")))
        .groupBy(F.col("doc").alias("_doc"))
        .agg(F.collect_set("at").alias("_removed"))
    )
    return (
        docs.join(removed, "_doc", "left")
        .withColumns({"text": without("text", "_removed"), "n_removed": F.coalesce(F.size("_removed"), F.lit(0))})
        .select(*(c for c in docs.columns if c not in ("_doc", "n_removed")), "n_removed")
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text after removing repeated lines, and how many went."""
    return dedup_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
