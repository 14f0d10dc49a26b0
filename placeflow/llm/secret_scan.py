"""Secret scan with corpus-wide ownership frequency.

Three fixed patterns find assigned credentials, access keys and long hex
strings.  Other long tokens that mix letters and digits are candidates only:
how many documents and owners hold the same token tells widely copied example
keys from credentials that belong to one owner, and the latter are reported as
well.  Values are compared by digest, so no secret is written to storage.

Everything runs in built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placeflow.llm.matches import matches
from placeflow.llm.shared import read_table, stored

ASSIGN = (
    r"((?i:password|passwd|secret|token|api_?key))"
    r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
KINDS = ["assign", "access", "hex", "owned"]  # in the order that breaks ties of position
SHORTEST_VALUE = 8  # characters of an assigned value

# A run of key characters that starts where no such run goes on and holds a digit and a letter.
CANDIDATE = (
    r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{20,}"
)
MOST_OWNERS = 1  # owners up to which a candidate is owner-specific
MOST_DOCUMENTS = 20  # documents up to which it is; examples are copied far more often


def _spans(found: Column, kind: str) -> Column:
    return F.transform(
        found,
        lambda m: F.struct(
            m["start"].alias("start"),
            F.lit(KINDS.index(kind)).alias("rank"),
            m["end"].alias("end"),
            F.sha2(m["value"], 256).alias("digest"),
        ),
    )


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["rank"] == KINDS.index(kind))).cast("long")


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span by start, then kind, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    texts = F.transform(
        F.array_sort(spans),
        lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"].cast("string"), s["end"].cast("string")),
    )
    return F.array_join(texts, ",")


def find_secrets(docs: DataFrame, owner: str = "source") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_owned, n_shared.

    ``spans`` lists all findings as ``kind:start:end`` in code points;
    ``base_sha256`` is the digest of that list without the kind ``owned``.
    ``n_shared`` counts the fixed patterns' findings whose value more than
    ``MOST_OWNERS`` owners or ``MOST_DOCUMENTS`` documents hold.  A null text
    counts as empty, and a null owner as one owner.
    """
    text = F.coalesce("text", F.lit(""))
    base = F.concat(
        _spans(F.filter(matches(text, ASSIGN, 2), lambda m: F.char_length(m["value"]) >= SHORTEST_VALUE), "assign"),
        _spans(matches(text, ACCESS), "access"),
        _spans(matches(text, HEX), "hex"),
    )
    found = stored(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
            base.alias("base"),
            _spans(matches(text, CANDIDATE), "owned").alias("candidates"),
        ),
        "secrets",
    ).withColumn(
        "candidates",
        F.filter(
            "candidates",
            lambda c: ~F.exists("base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"])),
        ),
    )
    each = found.select("row", "owner", F.explode(F.concat("base", "candidates")).alias("span")).select(
        "row", "owner", "span", F.col("span.digest").alias("digest")
    )
    # Counted per owner first, so that a token copied everywhere reaches one task as one row per owner.
    usage = (
        each.select("digest", "owner", "row")
        .distinct()
        .groupBy("digest", "owner")
        .agg(F.count("*").alias("documents"))
        .groupBy("digest")
        .agg(F.count("*").alias("owners"), F.sum("documents").alias("documents"))
        .where((F.col("owners") <= MOST_OWNERS) & (F.col("documents") <= MOST_DOCUMENTS))
        .select("digest")
    )
    owned = (
        each.join(usage, "digest")
        .groupBy("row")
        .agg(
            F.collect_list(F.when(F.col("span.rank") == KINDS.index("owned"), F.col("span"))).alias("owned"),
            F.count("*").alias("n_specific"),
        )
    )
    more = F.coalesce("owned", F.slice("base", 1, 0))
    return found.join(owned, "row", "left").select(
        "doc_id",
        *(_count("base", kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.concat("base", more)).alias("spans"),
        F.size(more).cast("long").alias("n_owned"),
        (F.size("base") + F.size(more) - F.coalesce("n_specific", F.lit(0))).alias("n_shared"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document; a document's source counts as its owner."""
    return find_secrets(read_table(spark, folder, "documents"))
