"""Writers: tables, line-protocol text files, term topics and a live store.

Batch writers overwrite their target, so rerunning a job replaces its output
instead of duplicating it.
"""

from __future__ import annotations

import urllib.request
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, *, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite a Parquet table and return it read back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    back = df.sparkSession.read.parquet(path)
    return back.select(*df.columns)


def write_lines(lines: DataFrame, path: str) -> DataFrame:
    """Overwrite text files with one line per row of the ``line`` column."""
    lines.select("line").write.mode("overwrite").text(path)
    return lines.sparkSession.read.text(path).withColumnRenamed("value", "line")


def write_to_topics(
    records: DataFrame,
    *,
    bootstrap_servers: str,
    options: dict[str, str] | None = None,
) -> None:
    """Send ``topic``/``key``/``value`` rows to Kafka (needs the Kafka package)."""
    writer = (
        records.select("topic", "key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
    )
    for name, value in (options or {}).items():
        writer = writer.option(name, value)
    writer.save()


LineSender = Callable[[list[str]], None]


def http_line_sender(url: str, token: str | None = None, timeout: float = 30.0) -> LineSender:
    """A sender that posts batches of lines to a store's write endpoint.

    ``url`` is the full write address including database or bucket and
    precision (milliseconds) parameters; ``token`` is sent as an
    authorization header when given. Credentials come from the caller.
    """

    def send(batch: list[str]) -> None:
        body = "\n".join(batch).encode("utf-8")
        request = urllib.request.Request(url, data=body, method="POST")
        request.add_header("Content-Type", "text/plain; charset=utf-8")
        if token:
            request.add_header("Authorization", f"Token {token}")
        with urllib.request.urlopen(request, timeout=timeout) as response:
            response.read()

    return send


def deliver_lines(
    lines: DataFrame,
    make_sender: Callable[[], LineSender],
    *,
    batch_size: int = 5000,
) -> None:
    """Deliver every line to a live store, in batches, from the executors.

    ``make_sender`` runs on each executor and returns a function that sends one
    batch. Every partition streams its lines without collecting them, so the
    write load spreads over the cluster. Stores that keep the last write per
    point make redelivery after a task retry harmless.
    """

    def deliver(rows: Iterable) -> None:
        send = make_sender()
        batch: list[str] = []
        for row in rows:
            batch.append(row["line"])
            if len(batch) >= batch_size:
                send(batch)
                batch = []
        if batch:
            send(batch)

    lines.select("line").foreachPartition(deliver)
