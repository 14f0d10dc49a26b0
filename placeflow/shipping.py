"""Make this package importable by the Python workers of a session.

Only the key-value sink runs Python code of this package on executors.
When the package is not installed there, it is zipped once per session into
the shared folder and added with ``SparkContext.addPyFile``, the standard
way to ship Python code with a job.
"""

from __future__ import annotations

import os
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession, folder: str) -> None:
    """Add a zip of this package to the session's Python path (once per application).

    ``folder`` must be a plain path (a shared mount); with a remote file
    system the package is expected on the executors already (``--py-files``).
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED or "://" in folder:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, f"placeflow-{app}.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    path = os.path.join(base, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    sc.addPyFile(target)
    _SHIPPED.add(app)
