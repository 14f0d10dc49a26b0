"""Exact similarity join of documents on word shingles with a token-group matrix.

Documents that could be similar are partitioned into groups: each shingle set
is cut into so many parts that two similar sets must agree in one, and sets
with a common part meet in the group of the first set that has it.  A set can
be in several groups.  A task holds a group's tokens as a
matrix of tokens and members.  The union of its tokens bounds a query's overlap
with the whole group; only if the bound allows a link are the members' own
columns summed.  A group of more than a block is cut into blocks, and each pair
of blocks is dealt out on its own.

Documents with equal sets are one member, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placeflow.llm.shared import connected_components, in_slices, read_table, small, stored

LETTERS = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))  # A-Z in lower case
GROWTH = 1.4  # from one size class of documents to the next
STEP = np.uint64(0x9E3779B97F4A7C15)
STEP_BACK = np.uint64(pow(int(STEP), -1, 2**64))
NO_PARTS = np.empty(0, np.int64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str, width: int = 3) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles of ``width`` words.

    Words are what ASCII white space separates, with A-Z in lower case.  A text
    with fewer words is one shingle; a text without words has none.
    """
    words = text.encode("utf-8", "surrogatepass").translate(LETTERS).split()
    if not words:
        return np.empty(0, np.uint64)
    data = np.frombuffer(b"".join(words), np.uint8).astype(np.uint64) + np.uint64(1)
    ends = np.cumsum([0, *map(len, words)])
    # Polynomial hash of every word at once, as a difference of running sums.
    back = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(data), STEP_BACK)]))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(data * back[:-1])])
    forth = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(data), STEP)]))
    word = _mixed((sums[ends[1:]] - sums[ends[:-1]]) * forth[ends[:-1]])
    word = np.concatenate([word, np.zeros(max(0, width - len(word)), np.uint64)])
    n = len(word) - width + 1
    shingles = np.zeros(n, np.uint64)
    for k in range(width):
        shingles = _mixed(shingles * STEP + word[k : k + n])
    return np.unique(shingles)


SIZES = [1]
while SIZES[-1] < 2**40:
    SIZES.append(max(SIZES[-1] + 1, int(SIZES[-1] * GROWTH)))


@cache
def _spare_parts(differing: int, least: int) -> int:
    """More empty parts than a set of at least ``least`` tokens is likely to have."""
    spare = 0
    while spare < differing:
        parts = differing + 1 + spare
        empty = parts * np.exp(-least / parts)
        if spare >= empty + 4 * np.sqrt(empty):
            break
        spare += 1 + spare // 50
    return spare


def set_parts(tokens: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the parts of a sorted token set; sets linked at ``percent`` share one.

    Two linked sets of a and b tokens differ in at most
    (a + b) * (100 - percent) / (100 + percent) tokens.  Cut into one part more
    than that, by ranges of token values, one part is equal.  How many parts
    there are depends on the size class of the larger set, so a set is also cut
    for the class of the largest set that it can be linked with.

    Empty parts would join unrelated sets.  Some more parts are cut than needed,
    so that linked sets also share one with tokens.  Only a set with so many
    empty parts that this could fail has them listed too.
    """
    n, found = len(tokens), [np.empty(0, np.uint64)]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mixed(tokens))])
    for size in {int(np.searchsorted(SIZES, m, "right")) for m in (n, n * 100 // percent)} if n else ():
        differing = 2 * (SIZES[size] - 1) * (100 - percent) // (100 + percent)
        if differing == 0:
            continue  # only equal sets are linked
        parts = differing + 1 + _spare_parts(differing, SIZES[size - 1] * percent // 100)
        cuts = (np.arange(1, parts) * (2.0**64 / parts)).astype(np.uint64)
        cuts = np.concatenate([[0], np.searchsorted(tokens, cuts), [n]])
        place = _mixed(np.arange(parts, dtype=np.uint64) * STEP + np.uint64(size))
        held = np.diff(cuts) > 0
        if np.count_nonzero(~held) >= parts - differing:
            held[:] = True
        found.append(_mixed(np.diff(sums[cuts]) + place)[held])
    return np.concatenate(found).view(np.int64)


def _features(percent: int, width: int):
    """Set size, digest and parts of each text."""

    def features(texts: pa.Array) -> pa.Array:
        sets = [shingle_set(t.as_py() or "", width) for t in texts]
        parts = [set_parts(s, percent) for s in sets]
        ends = np.cumsum([0, *map(len, parts)])
        return pa.StructArray.from_arrays(
            [
                pa.array([*map(len, sets)], pa.int64()),
                pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([NO_PARTS, *parts]))),
            ],
            names=["size", "digest", "parts"],
        )

    return F.arrow_udf(in_slices(features), "struct<size:bigint,digest:binary,parts:array<bigint>>")


def _tokens(width: int):
    def tokens(texts: pa.Array) -> pa.Array:
        return pa.array((shingle_set(t.as_py() or "", width).tobytes() for t in texts), pa.binary())

    return F.arrow_udf(in_slices(tokens), "binary")


def links_between(queries: list[np.ndarray], group: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Index pairs of a query set and a group's set with at least ``percent`` similarity."""
    sizes = np.fromiter(map(len, group), np.int64, len(group))
    tokens, member = np.concatenate(group), np.repeat(np.arange(len(group)), sizes)
    order = np.argsort(tokens, kind="stable")
    tokens, member = tokens[order], member[order]
    union, starts = np.unique(tokens, return_index=True)
    ends = np.append(starts[1:], len(tokens))
    links = []
    for q, query in enumerate(queries):
        at = np.minimum(np.searchsorted(union, query), len(union) - 1)
        held = at[union[at] == query]
        if 100 * len(held) < percent * len(query):
            continue  # no member can share enough tokens
        lengths = ends[held] - starts[held]
        before = np.cumsum(lengths) - lengths
        columns = member[np.repeat(starts[held] - before, lengths) + np.arange(lengths.sum())]
        common = np.bincount(columns, minlength=len(group))
        linked = 100 * common >= percent * (len(query) + sizes - common)
        links += [(q, int(m)) for m in np.flatnonzero(linked)]
    return links


BLOCK_TOKENS = 1_000_000  # tokens of a block, about; a task holds two blocks
PASSES = 6  # large inputs are shuffled in so many passes, each of which needs that much less disk
PASS_TOKENS = 20_000_000  # smaller inputs take fewer passes


def _passes(tokens: int | None) -> int:
    return min(PASSES, (tokens or 0) // PASS_TOKENS + 1)


def _all_of(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, parts)


def _block_links(percent: int):
    """Links within each pair of blocks, as few as connect the same sets."""

    def links(rows: pa.Table) -> pa.Table:
        frame = rows.to_pandas()
        found = []
        for (_, left, right), pair in frame.groupby(["group", "left", "right"], sort=False):
            sets = [np.frombuffer(t, np.uint64) for t in pair.tokens]
            ids, block = pair.id.to_numpy(), pair.block.to_numpy()
            # Members of the most frequent class are connected already, so they are not compared with each other.
            main = (pair.known == pair.known.mode()[0]).to_numpy()
            a, b = block == left, block == right
            root = list(range(len(ids)))
            for queries, group in ((a & ~main, b), (b & ~main, a & main)):
                queries, group = np.flatnonzero(queries), np.flatnonzero(group)
                if not len(queries) or not len(group):
                    continue
                for q, m in links_between([sets[i] for i in queries], [sets[i] for i in group], percent):
                    x, y = _root(root, queries[q]), _root(root, group[m])
                    if x != y:
                        root[max(x, y)] = min(x, y)
                        found.append((ids[queries[q]], ids[group[m]]))
        return pa.table([pa.array([f[k] for f in found], rows.schema.field("id").type) for k in (0, 1)], ["a", "b"])

    return links


def links_in_groups(members: DataFrame, texts: DataFrame, tokens: Callable[[Column], Column], percent: int) -> DataFrame:
    """``(a, b)``: links that connect all members of a group with at least ``percent`` similarity.

    ``members`` has (id, group, size, known) and is ``stored``; members of a
    group with the same ``known`` are connected already.  ``tokens`` makes the
    sorted token set from ``text`` in ``texts``, which has (id, text).
    """
    blocks = members.groupBy("group").agg(
        F.ceil(F.sum("size") / BLOCK_TOKENS).cast("int").alias("blocks"), F.count("*").alias("n")
    )
    wanted = members.join(blocks.where("n > 1"), "group").select(
        "id", "group", "size", "known", "blocks", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block")
    )
    wanted = stored(wanted, "blocks")
    # Groups of one block are dealt out in batches, pairs of blocks one by one.
    batches = (members.agg(F.sum("size")).first()[0] or 0) // BLOCK_TOKENS + 1
    batch = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("group"), F.lit(batches)))
    large = F.when(F.col("blocks") > 1, F.col("group"))
    kind = members.schema["id"].dataType.simpleString()
    passes = _passes(wanted.agg(F.sum(F.col("size") * F.col("blocks"))).first()[0])

    def links(number: int) -> DataFrame:
        def now(other: Column) -> Column:
            return F.pmod(F.hash("group", F.least("block", other), F.greatest("block", other)), F.lit(passes)) == number

        others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), now)
        some = wanted.drop("size").withColumn("others", others).where("size(others) > 0")
        return (
            texts.join(small(some), "id")
            .select("id", "group", "known", "blocks", "block", "others", tokens(F.col("text")).alias("tokens"))
            .withColumn("other", F.explode("others"))
            .withColumns({"left": F.least("block", "other"), "right": F.greatest("block", "other")})
            .withColumns({"batch": batch, "large": large})
            .drop("blocks", "other", "others")
            .groupBy("batch", "large", "left", "right")
            .applyInArrow(_block_links(percent), f"a {kind}, b {kind}")
        )

    return _all_of([stored(links(number), "links") for number in range(passes)])


def _root(root: list[int], i: int) -> int:
    while root[i] != i:
        root[i] = root[root[i]]
        i = root[i]
    return i


def similar_documents(docs: DataFrame, percent: int = 90, width: int = 3) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs``.

    Two documents are linked when 100 times the number of their common shingles
    is at least ``percent`` times the number of all shingles of both.  A shingle
    is a run of ``width`` words.
    ``component_id`` is the smallest doc_id that links reach, the document's own
    included.  Texts that are null or without words are linked with nothing.
    A null doc_id links nothing and stays null, unless its text's shingles equal
    those of another document, whose component it then gets.
    """
    docs = docs.select("doc_id", "text")
    each = docs.select("doc_id", _features(percent, width)("text").alias("f")).select("doc_id", "f.*")
    each = stored(each, "shingle-sets")
    # One member for all documents with the same set.
    members = (
        each.where("size > 0").groupBy("digest").agg(F.min("doc_id").alias("id"), F.count("*").alias("documents"))
    )
    members = stored(members, "members")
    passes, near = _passes(each.agg(F.sum("size")).first()[0]), []
    for number in range(passes):
        some = F.filter("parts", lambda part: F.pmod(part, F.lit(passes)) == number)
        parts = each.select("doc_id", F.explode(some).alias("part"))
        shared = parts.groupBy("part").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        shared = stored(shared.where("first < last").select("part", "first"), "shared-parts")
        pairs = parts.join(small(shared), "part").where("doc_id != first").select("doc_id", "first").distinct()
        near.append(stored(pairs, "common-parts"))
    near = _all_of(near).distinct()
    # All documents with a common part are in the group of the first of them.
    groups = near.union(near.select("first", "first").distinct()).toDF("id", "group")
    sized = groups.join(each.select(F.col("doc_id").alias("id"), "size", "digest"), "id").join(
        members.select("id", "digest"), ["id", "digest"]
    )
    sized = stored(sized.drop("digest").withColumn("known", F.col("id")), "group-members")
    links = links_in_groups(sized, docs.withColumnRenamed("doc_id", "id"), _tokens(width), percent)
    found = connected_components(links, "similar-documents").toDF("id", "component")
    classes = members.join(found, "id", "left").select("digest", F.coalesce("component", "id").alias("component_id"))
    return each.join(classes, "digest", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_similar(docs: DataFrame, percent: int = 90, width: int = 3) -> DataFrame:
    """``docs`` with one document of each group of similar ones, the one with the smallest doc_id."""
    later = similar_documents(docs, percent, width).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(small(stored(later, "later-copies")), "doc_id", "left_anti").select(docs.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of shingles and its group of near-copies."""
    return similar_documents(read_table(spark, folder, "documents"))
