"""The daily point-of-interest catalog from address-suggestion logs.

Each log row may hold a payload listing suggested places.  The payload is
parsed once per row; the walk over its elements (see
:mod:`placeflow.functions.suggestions`) decides which elements are kept,
skipped or lost.  Kept elements become catalog entries keyed
``POI_<area>_<displayname>`` with the element's whole JSON as value, and the
catalog holds one entry per key.

Deduplication is a grouped aggregation with partial aggregation before the
shuffle; the same place suggested many times a day collapses map-side, so a
popular key never concentrates its raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeflow.functions import suggestions as sg
from placeflow.functions.reuse import per_context

ENTRY_COLUMNS = ["log_id", "pos", "key", "value"]


def extract_log_payload(log: DataFrame) -> DataFrame:
    """log_id, run_date and the raw ``json_str`` payload (NULL when absent)."""
    return log.select("log_id", "run_date", sg.payload_of(F.col("param")).alias("payload"))


@per_context
def _walk_columns() -> tuple:
    payload, repeated = F.col("payload"), F.coalesce("_r", F.lit(False))
    whole = {"_one": F.coalesce(sg.is_one_value(payload), F.lit(False))}
    parsed = {"_v": F.when(F.col("_one"), sg.parsed_payload(payload))}
    again = {"_r": F.when(F.col("_one") & F.col("_v").isNull(), sg.repeats_keys(payload))}
    elements = {
        "_el": F.when(F.col("_v").isNotNull(), sg.result_elements(F.col("_v"))).when(
            repeated, F.transform(sg.result_texts(payload), sg.element_of_text)
        )
    }
    kind = (
        F.when(payload.isNull(), F.lit("no_payload"))
        .when(F.col("_v").isNull() & ~repeated, F.lit("bad_json"))
        .when(F.col("_el").isNull(), F.lit("no_result"))
        .otherwise(F.lit("walked"))
    )
    walked = {
        "kind": kind,
        "_tx": F.when(F.col("_el").isNotNull(), sg.result_texts(F.col("payload"))),
        "_st": sg.statuses(F.col("_el")),
    }
    ends = {"n_elements": F.size(F.col("_el")), "end_pos": sg.walk_end(F.col("_st"))}
    return whole, parsed, again, elements, walked, ends


def walk_payloads(payloads: DataFrame) -> DataFrame:
    """Per log row: the parsed elements, their texts, statuses and where the walk ends.

    Adds ``kind`` ('no_payload', 'bad_json', 'no_result' or 'walked'),
    ``_el`` (array of variants), ``_tx`` (array of texts), ``_st`` (array of
    statuses), ``n_elements`` and ``end_pos`` (NULL when no element ends it).
    """
    for columns in _walk_columns():
        payloads = payloads.withColumns(columns)
    return payloads.drop("_one", "_v", "_r")


@per_context
def _explode_columns() -> tuple:
    limit = F.coalesce(F.col("end_pos"), F.col("n_elements"))
    generator = F.posexplode(
        F.arrays_zip(
            F.slice(F.col("_el"), 1, limit),
            F.slice(F.col("_st"), 1, limit),
            F.slice(F.col("_tx"), 1, limit),
        )
    ).alias("pos", "_z")
    el = F.col("_z").getField("0")
    kept = F.col("_z").getField("1") == "keep"
    fields = [
        F.col("pos").cast("int").alias("pos"),
        F.col("_z").getField("1").alias("status"),
        F.coalesce(F.col("_z").getField("2"), F.to_json(el)).alias("element"),
        F.when(kept, el).alias("_kept"),
    ]
    area = sg.area_member(F.col("_kept"))
    kind = F.schema_of_variant(F.col("_area"))
    key = sg.catalog_key(sg.area_text(F.col("_area"), F.col("_kind")), F.col("_kept")).alias("key")
    return generator, fields, area, kind, key


def explode_suggestions(walked: DataFrame) -> DataFrame:
    """One row per element before the walk's end: log_id, pos, status, element text.

    Also carries ``key`` (for every row; meaningful for kept rows) and
    ``run_date`` when present.  The key's area is looked up once, then its
    type once, then the key is composed.
    """
    extra = ["run_date"] if "run_date" in walked.columns else []
    generator, fields, area, kind, key = _explode_columns()
    rows = walked.where(F.col("kind") == "walked").select("log_id", *extra, generator)
    staged = rows.select("log_id", *extra, *fields).withColumn("_area", area).withColumn("_kind", kind)
    return staged.select("log_id", *extra, "pos", "status", "element", key)


def key_catalog_entries(exploded: DataFrame) -> DataFrame:
    """Kept elements with their catalog key and whole JSON value."""
    extra = ["run_date"] if "run_date" in exploded.columns else []
    return exploded.where(F.col("status") == "keep").select(
        "log_id", *extra, "pos", "key", F.col("element").alias("value")
    )


def catalog_per_key(entries: DataFrame, by: list[str] | None = None) -> DataFrame:
    """One entry per (``by``..., key): the value of the first (log_id, pos) suggesting it.

    Picking one whole record keeps fields from ever mixing across records.
    """
    keys = [*(by or []), "key"]
    first = F.min(F.struct("log_id", "pos", "value"))
    return entries.groupBy(*keys).agg(first.getField("value").alias("value"))


def suggestion_rejects(walked: DataFrame) -> DataFrame:
    """Log rows whose payload is missing, not JSON, lacks ``result`` or whose walk ended early."""
    reason = F.when(F.col("kind") != "walked", F.col("kind")).when(
        F.col("end_pos").isNotNull(), F.lit("walk_ended")
    )
    return walked.select(
        "log_id",
        reason.alias("reason"),
        F.when(F.col("kind") == "walked", F.col("end_pos")).alias("end_pos"),
    ).where(F.col("reason").isNotNull())


def payload_quality(walked: DataFrame) -> DataFrame:
    """Per day: rows, missing and bad payloads, and elements kept, skipped or lost."""
    walked_rows = F.col("kind") == "walked"
    limit = F.coalesce(F.col("end_pos"), F.col("n_elements"))
    seen = F.slice(F.col("_st"), 1, limit)
    kept = F.size(F.filter(seen, lambda s: s == "keep"))
    skipped = F.size(F.filter(seen, lambda s: s == "skip"))
    per_row = walked.select(
        "run_date",
        F.col("kind"),
        F.when(walked_rows, F.col("n_elements")).alias("elements"),
        F.when(walked_rows, kept).alias("kept"),
        F.when(walked_rows, skipped).alias("skipped"),
        F.when(walked_rows, F.col("n_elements") - limit).alias("lost"),
    )
    return per_row.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("log_rows"),
        F.count_if(F.col("kind") == "no_payload").alias("no_payload"),
        F.count_if(F.col("kind").isin("bad_json", "no_result")).alias("bad_payload"),
        F.coalesce(F.sum("elements"), F.lit(0)).cast("bigint").alias("elements"),
        F.coalesce(F.sum("kept"), F.lit(0)).cast("bigint").alias("kept"),
        F.coalesce(F.sum("skipped"), F.lit(0)).cast("bigint").alias("skipped"),
        F.coalesce(F.sum("lost"), F.lit(0)).cast("bigint").alias("lost"),
    )


def _same_numbers(json: Column) -> Column:
    """JSON text with equal numbers written alike: ``1.0E2`` and ``100.0`` as ``100``."""
    tokens = F.regexp_extract_all(json, F.lit(r'"(?:[^"\\]|\\.)*+"|-?[0-9][0-9.eE+-]*+|[^"0-9-]++'), F.lit(0))

    def plain(token: Column) -> Column:
        decimals = [token.try_cast(t).cast("string") for t in ("decimal(38,18)", "decimal(38,0)")]
        exact = F.when(token.contains("E"), F.coalesce(*decimals, token)).otherwise(token)
        fraction = token.rlike("^-?[0-9]") & exact.contains(".")
        return F.when(fraction, F.regexp_replace(exact, r"\.?0+$", "")).otherwise(exact)

    # Parsed values print an exponent or a zero fraction only for numbers given with an exponent.
    return F.when(json.rlike(r"[0-9]E-?[0-9]|\.0(?![0-9])"), F.array_join(F.transform(tokens, plain), "")).otherwise(json)


def key_conflicts(entries: DataFrame) -> DataFrame:
    """Keys whose kept elements hold two or more different JSON values.

    Values compare as JSON: the canonical text of the parsed value, so key
    order, spacing and the way a number is written do not matter.  Two small
    aggregations (per key and value, then per key) avoid a distinct aggregate
    over raw rows.
    """
    canonical = F.coalesce(_same_numbers(F.to_json(F.try_parse_json(F.col("value")))), F.col("value"))
    per_value = entries.groupBy("key", canonical.alias("_canon")).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_value.groupBy("key")
        .agg(F.sum("_n").cast("bigint").alias("elements"), F.count(F.lit(1)).alias("distinct_values"))
        .where(F.col("distinct_values") >= 2)
    )
