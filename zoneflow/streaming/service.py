"""The streaming enrichment as a lasting application.

Two queries read the messages: one hands the summary to the writers that the caller gives,
one prints it.  Both wait for new messages and take them up as they come.  The application
ends when either query ends or a stop is asked for; started again with the same folder, it
goes on where it was.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from zoneflow.sources import fs
from zoneflow.streaming import runner, summary


def stop_file(spark: SparkSession, path: str) -> Callable[[], bool]:
    """A stop request that an operator makes by creating a file."""
    return lambda: fs.exists(spark, path)


class EnrichmentService:
    """The summary of a message stream, kept up to date for any writers.

    ``source`` is a streaming DataFrame with topic records and ``bio`` gives the biographies,
    asked for anew by every micro-batch.  Every writer gets each micro-batch's summary and its
    number: the groups that changed, or all with ``changed_only=False``.  A batch may come
    again after a failure, so writers replace what they wrote under the same number.
    ``path`` holds checkpoints and counts.
    """

    def __init__(
        self, source: DataFrame, bio: Callable[[], DataFrame], writers: list[runner.BatchFn], path: str,
        changed_only: bool = True, console: runner.BatchFn = runner.to_console,
    ):
        self.source = source
        self.bio = bio
        self.outputs = {"sinks": runner.fan_out_to(*writers), "console": console}
        self.path = path.rstrip("/")
        self.changed_only = changed_only

    def _start(self, name: str, available_now: bool, every: str) -> StreamingQuery:
        folder = f"{self.path}/{name}"
        running = summary.RunningSummary(self.source.sparkSession, f"{folder}/counts", self.bio)
        writer = self.source.writeStream.foreachBatch(running.batches(self.outputs[name], self.changed_only))
        return runner.start(writer, f"{folder}/checkpoint", available_now, every=every)

    def run(self, stop: Callable[[], bool] = lambda: False, available_now: bool = False, every: str = "10 seconds", poll: float = 1.0) -> None:
        """Run until ``stop()`` is true or a query ends; a query's failure is raised here.

        With ``available_now`` the queries end by themselves once they have read what is there;
        the writers' query is then given the time to do so.
        """
        sinks, console = queries = [self._start(name, available_now, every) for name in self.outputs]
        try:
            while sinks.isActive and (console.isActive or available_now and console.exception() is None) and not stop():
                sinks.awaitTermination(poll)
        finally:
            for query in queries:
                query.stop()
        for query in queries:
            if query.exception() is not None:
                raise query.exception()
