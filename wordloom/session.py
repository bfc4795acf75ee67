"""Build a SparkSession tuned for this library. Any other session also works."""

import os

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    # Tokens compress well, so even a few hundred kilobytes justify a separate task.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Return each task's summed replicas with its status update, bypassing the block manager.
    "spark.task.maxDirectResultSize": "8m",
}

# Unix domain sockets speed up short Python tasks. Socket paths have a length limit that cluster
# managers' working directories often exceed, so enable them only in local mode.
_LOCAL_SETTINGS = {
    "spark.python.unix.domain.socket.enabled": str(os.name == "posix").lower()
}


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` determines it."""
    defaults = _SETTINGS | (
        _LOCAL_SETTINGS if (master or "").startswith("local") else {}
    )
    builder = SparkSession.builder.appName("wordloom").config(
        map=defaults | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
