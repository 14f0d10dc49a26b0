"""Settings shared by the jobs: run dates and the output folder.

Dates come from the call, else from the job's configuration at launch
(``spark.placeflow.runDate``, ``spark.placeflow.startDate``,
``spark.placeflow.endDate`` as ``yyyy-MM-dd`` or ``yyyyMMdd``), else from the
defaults below.

Jobs that write take an output root.  When none is given they write under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), which every
executor can reach; a machine-local folder would not survive losing the
machine.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import SparkSession

RUN_DATE_KEY = "spark.placeflow.runDate"
START_DATE_KEY = "spark.placeflow.startDate"
END_DATE_KEY = "spark.placeflow.endDate"

# Default reporting day and range when neither the call nor the configuration names one.
DEFAULT_RUN_DATE = dt.date(2026, 3, 5)
DEFAULT_START_DATE = dt.date(2026, 3, 1)
DEFAULT_END_DATE = dt.date(2026, 3, 14)


def parse_date(text: str | dt.date) -> dt.date:
    if isinstance(text, dt.date):
        return text
    text = text.strip()
    fmt = "%Y%m%d" if len(text) == 8 and text.isdigit() else "%Y-%m-%d"
    return dt.datetime.strptime(text, fmt).date()


def _configured(spark: SparkSession, key: str, default: dt.date) -> dt.date:
    value = spark.conf.get(key, None)
    return parse_date(value) if value else default


def resolve_run_date(
    spark: SparkSession, run_date: str | dt.date | None = None, default: dt.date = DEFAULT_RUN_DATE
) -> dt.date:
    """The call's date, else the configured ``spark.placeflow.runDate``, else the default."""
    if run_date is not None:
        return parse_date(run_date)
    return _configured(spark, RUN_DATE_KEY, default)


def resolve_range(
    spark: SparkSession,
    start_date: str | dt.date | None = None,
    end_date: str | dt.date | None = None,
) -> tuple[dt.date, dt.date]:
    start = parse_date(start_date) if start_date is not None else _configured(
        spark, START_DATE_KEY, DEFAULT_START_DATE
    )
    end = parse_date(end_date) if end_date is not None else _configured(
        spark, END_DATE_KEY, DEFAULT_END_DATE
    )
    if end < start:
        raise ValueError(f"end date {end} is before start date {start}")
    return start, end


def local_path(folder: str) -> str:
    """A ``file:`` URI as a plain path; other paths unchanged."""
    return folder.removeprefix("file://").removeprefix("file:")


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named in ``spark.checkpoint.dir``.

    A session in local mode with no folder configured gets a fresh temporary
    one (its machine is the whole cluster); on a cluster the setting is
    required.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="placeflow-"))
        folder = sc.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder there or pass an output root"
        )
    return folder.rstrip("/")


def default_output_root(spark: SparkSession, job: str) -> str:
    """``<shared folder>/placeflow/<job>``: the output root of a job given none."""
    return f"{shared_folder(spark)}/placeflow/{job}"


def fresh_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder under the job's default root (one per run)."""
    return f"{default_output_root(spark, job)}/run-{uuid.uuid4().hex}"
