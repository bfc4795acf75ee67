"""Low-latency all-reduce sums across the tasks of a barrier stage.

``BarrierTaskContext.allGather`` sends strings through the driver, which is too slow for
model-sized arrays. They are exchanged through a directory mounted on every executor instead.
"""

import os
import time
from pathlib import Path
from urllib.parse import urlparse
from urllib.request import url2pathname

import numpy as np
from pyspark import BarrierTaskContext
from pyspark.sql import SparkSession

from wordloom.plans.lineage import get_checkpoint_dir
from wordloom.sources.storage import HadoopPath

EXCHANGE_SETTING = "spark.wordloom.taskExchange.enabled"

# Busy-wait first: each task has its own core, and most waits are shorter than the wake-up latency.
_AWAKE_SECONDS, _POLL_SECONDS = 0.1, 0.002


def get_mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local file system path for ``path``, or None if it requires a Hadoop client."""
    uri = urlparse(HadoopPath(spark, path).uri())
    return url2pathname(uri.path) if uri.scheme == "file" else None


def count_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the current executors can run concurrently."""
    context = spark.sparkContext._jsc.sc()
    return context.maxNumConcurrentTasks(
        context.resourceProfileManager().defaultResourceProfile()
    )


def can_exchange(spark: SparkSession, n_tasks: int) -> bool:
    """Return whether ``n_tasks`` can run in barrier mode with the checkpoint directory mounted."""
    context = spark.sparkContext._jsc.sc()
    return (
        spark.conf.get(EXCHANGE_SETTING, "true").lower() == "true"
        and not context.getConf().getBoolean("spark.dynamicAllocation.enabled", False)
        and os.name == "posix"
        and n_tasks <= count_task_slots(spark)
        and get_mounted_path(spark, get_checkpoint_dir(spark)) is not None
    )


class Exchange:
    """A task's endpoint for collective operations. It reuses the same two files in every round."""

    def __init__(self, folder: Path, task: int, n_tasks: int):
        folder.mkdir(parents=True, exist_ok=True)
        self.task = task
        self.n_tasks = n_tasks
        self._folder = folder
        self._turn = 0
        self._published = np.empty(0)

    @classmethod
    def of_stage(cls, folder: str) -> "Exchange":
        """Create the current barrier task's exchange. A retried stage uses a new subdirectory."""
        context = BarrierTaskContext.get()
        attempt_ids = context.allGather(str(context.taskAttemptId()))
        return cls(
            Path(folder, min(attempt_ids)), context.partitionId(), len(attempt_ids)
        )

    def sum(self, values: np.ndarray) -> np.ndarray:
        """All-reduce: return the sum of all tasks' float64 arrays, added in task order.

        Each task reduces one slice, then the slices are all-gathered. No task can finish one phase
        until all tasks have read the other phase's files, which are then safe to overwrite.
        """
        total = np.zeros(len(values))
        slices = np.array_split(total, self.n_tasks)
        local_slice = slices[self.task]
        offset = sum(part.nbytes for part in slices[: self.task])
        self._publish("terms", values)
        for task in range(self.n_tasks):
            local_slice += self._read("terms", task, np.empty_like(local_slice), offset)
        self.gather(slices)
        return total

    def deal(self, send_buffer: np.ndarray, recv_buffer: np.ndarray) -> np.ndarray:
        """All-to-all: exchange one row with each task. Must be followed by ``gather``."""
        self._publish("terms", send_buffer)
        for task, row in enumerate(recv_buffer):
            self._read("terms", task, row, self.task * row.nbytes)
        return recv_buffer

    def gather(self, slices: list[np.ndarray]) -> None:
        """All-gather: publish this task's slice and fill the other tasks' slices in place."""
        self._publish("sums", slices[self.task])
        for task, part in enumerate(slices):
            self._read("sums", task, part)
        self._turn += 1

    def _publish(self, phase: str, values: np.ndarray) -> None:
        staging_path = f"{self._folder}/{phase}-{self.task}-{self._turn - 1}"
        with open(staging_path, "r+b" if self._turn else "xb") as file:
            file.write(values)
        os.rename(staging_path, f"{self._folder}/{phase}-{self.task}-{self._turn}")
        self._published = values

    def _read(
        self, phase: str, task: int, recv_buffer: np.ndarray, offset: int = 0
    ) -> np.ndarray:
        if task == self.task:
            recv_buffer[:] = np.frombuffer(
                self._published, count=len(recv_buffer), offset=offset
            )
            return recv_buffer
        path = f"{self._folder}/{phase}-{task}-{self._turn}"
        fd = _open_when_ready(path)
        try:
            if os.preadv(fd, [recv_buffer], offset) != recv_buffer.nbytes:
                raise OSError(f"{path} is incomplete")
        finally:
            os.close(fd)
        return recv_buffer


def _open_when_ready(path: str) -> int:
    """Wait for another task's file and open it. If that task fails, Spark aborts this one too."""
    spin_deadline = time.monotonic() + _AWAKE_SECONDS
    while time.monotonic() < spin_deadline:
        try:
            return os.open(path, os.O_RDONLY)
        except FileNotFoundError:
            os.sched_yield()
    # A network file system may cache a negative lookup until the directory is listed again.
    folder, name = os.path.split(path)
    while name not in os.listdir(folder):
        time.sleep(_POLL_SECONDS)
    return os.open(path, os.O_RDONLY)
