"""Make the package importable on executors.

Pandas UDFs and stateful processors run in Python workers on the
executors, which import this package.  On a cluster the package is
normally shipped with ``--py-files``; :func:`ship_package` does the same
from a live session.
"""

from __future__ import annotations

import os
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

import alarmscope


def ship_package(spark: SparkSession, folder: str) -> str:
    """Zip this package into ``folder`` and add it to the session's Python path.

    ``folder`` must be readable where the Python workers run (on a cluster,
    a shared path; Spark then copies the archive to each executor).
    """
    package_dir = Path(alarmscope.__file__).resolve().parent
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, "alarmscope.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for path in sorted(package_dir.rglob("*.py")):
            zf.write(path, path.relative_to(package_dir.parent).as_posix())
    spark.sparkContext.addPyFile(target)
    # Python functions created from now on carry this environment to the
    # processes that run them, including the driver-side runner of
    # stateful streaming processors, which does not see files added above.
    env = spark.sparkContext.environment
    env["PYTHONPATH"] = os.pathsep.join(p for p in (target, env.get("PYTHONPATH")) if p)
    return target
