"""Benchmark decontamination: test items that occur in training text with few edits.

An item of n characters may differ from a passage by up to n * ``ERROR_RATE``
edits.  Split into one piece more than that, it leaves at least one piece
untouched (pigeonhole), so exact hits of pieces find every candidate passage.
Myers' bit-parallel distance then verifies each candidate.
"""

from __future__ import annotations

from collections import defaultdict
from functools import cached_property

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from placeflow.llm.shared import read_table

ERROR_RATE = 0.08
SPACES = "\t\n\v\f\r\x85\xa0\u2028\u2029\u3000"
ITEM_CHARS = 4_000_000  # characters of test items searched for in one pass over the documents


def plain(text: str) -> str:
    """Lower case and with every white space as a space; positions stay the same."""
    lower = text.lower()
    if len(lower) != len(text):
        lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    for space in SPACES:
        lower = lower.replace(space, " ")
    return lower


class Myers:
    """Edit distance of one pattern to passages of texts, one bit per pattern character."""

    def __init__(self, pattern: str):
        self.length = len(pattern)
        self.places: dict[str, int] = defaultdict(int)
        for i, c in enumerate(pattern):
            self.places[c] |= 1 << i

    def nearest(self, text: str, anchored: bool = False) -> tuple[int, int]:
        """Least distance to a passage of ``text``, and where the first such passage ends.

        The passage may start anywhere, or at the start of ``text`` if ``anchored``.
        """
        full, top = (1 << self.length) - 1, 1 << (self.length - 1)
        plus, minus, distance = full, 0, self.length
        best, end = distance, 0
        places = self.places
        for i, c in enumerate(text, 1):
            equal = places.get(c, 0)
            vertical = equal | minus
            horizontal = (((equal & plus) + plus) ^ plus) | equal
            up = minus | (full & ~(horizontal | plus))
            down = plus & horizontal
            if up & top:
                distance += 1
            elif down & top:
                distance -= 1
            up = (up << 1) | anchored
            plus = (down << 1) & full | (full & ~(vertical | up))
            minus = up & vertical
            if distance < best:
                best, end = distance, i
        return best, end


class ItemFinder:
    """Finds items in texts.  Each task builds the search automaton from the items."""

    def __init__(self, items: list[tuple], error_rate: float):
        self.items = [(i, plain(t)) for i, t in items]
        self.error_rate = error_rate

    def errors(self, item: str) -> int:
        return int(len(item) * self.error_rate)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        pieces = defaultdict(list)
        for n, (_, item) in enumerate(self.items):
            parts = self.errors(item) + 1
            cuts = [len(item) * k // parts for k in range(parts + 1)]
            for a, b in zip(cuts, cuts[1:]):
                pieces[item[a:b]].append((n, b))
        found = ahocorasick.Automaton()
        for piece, where in pieces.items():
            found.add_word(piece, where)
        found.make_automaton()
        return found

    @cached_property
    def _patterns(self) -> list[tuple[Myers, Myers]]:
        return [(Myers(t), Myers(t[::-1])) for _, t in self.items]

    def find(self, text: str) -> list[dict]:
        """The best passage for each item that occurs in ``text``."""
        if not self.items:
            return []
        text = plain(text)
        starts = defaultdict(set)  # where each item would start, by its pieces' hits
        for last, where in self._automaton.iter(text):
            for n, end in where:
                starts[n].add(last + 1 - end)
        found = []
        for n, at in starts.items():
            if best := self._verify(text, n, sorted(at)):
                distance, start, end = best
                found.append({"item_id": self.items[n][0], "start": start, "end": end, "distance": distance})
        return found

    def _verify(self, text: str, n: int, starts: list[int]) -> tuple[int, int, int] | None:
        length, most = len(self.items[n][1]), self.errors(self.items[n][1])
        forward, backward = self._patterns[n]
        best = None
        while starts:
            # Starts that lie close together are one candidate.
            k = next((k for k in range(1, len(starts)) if starts[k] - starts[k - 1] > 2 * most), len(starts))
            begin, stop = max(0, starts[0] - most), starts[k - 1] + length + most
            starts = starts[k:]
            distance, end = forward.nearest(text[begin:stop])
            if distance <= most and (best is None or distance < best[0]):
                end += begin
                _, size = backward.nearest(text[max(0, end - length - most) : end][::-1], anchored=True)
                best = distance, end - size, end
            if best and best[0] == 0:
                break
        return best


def _batches(items: DataFrame):
    """The non-empty items in lists of about ``ITEM_CHARS`` characters each."""
    items = items.select("item_id", "text").where("item_id is not null and length(trim(text)) > 0").distinct()
    chars = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    parts = chars // ITEM_CHARS + 1
    for part in range(parts):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()]


def leaked_items(text: Column, items: DataFrame, error_rate: float = ERROR_RATE) -> Column:
    """Array of (item_id, start, end, distance): the items that occur in a text column.

    Positions are code points of the text.  Null and empty texts hold nothing.
    Items that are null, blank or without an id are ignored.
    """
    id_type = items.schema["item_id"].dataType
    fields = [("item_id", to_arrow_type(id_type)), *((f, pa.int32()) for f in ("start", "end", "distance"))]
    result = f"array<struct<item_id:{id_type.simpleString()},start:int,end:int,distance:int>>"

    def search(batch: list[tuple]) -> Column:
        finder = ItemFinder(batch, error_rate)

        @F.arrow_udf(result)
        def find(texts: pa.Array) -> pa.Array:
            return pa.array([finder.find(t.as_py() or "") for t in texts], pa.list_(pa.struct(fields)))

        return find(text)

    return F.concat(*map(search, _batches(items)))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those that hold a test item; all columns stay."""
    return docs.where(F.size(leaked_items(F.col("text"), items)) == 0)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document and benchmark item that it holds, with the passage's place."""
    docs = read_table(spark, folder, "documents")
    leaks = leaked_items(F.col("text"), read_table(spark, folder, "benchmark"))
    return docs.select("doc_id", F.explode(leaks).alias("leak")).select("doc_id", "leak.*")
