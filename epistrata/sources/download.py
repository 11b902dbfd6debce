"""Download daily report files from the publisher's URL."""

import time
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from http import HTTPStatus
from http.client import HTTPResponse, IncompleteRead
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import SparkSession

from epistrata.sources.landing import create_file_names_df
from epistrata.sources.scratch import scratch_folder

CHUNK_BYTES = 2**20
TIMEOUT_SECONDS = 60
RETRY_DELAYS_SECONDS = (2, 10, 60)


def download(
    spark: SparkSession,
    base_url: str,
    names: Sequence[str],
    connections: int = 8,
    opener: Callable = urlopen,
    pauses: Sequence[float] = RETRY_DELAYS_SECONDS,
) -> str:
    """Download the named files on the executors into a new landing folder and return its path.

    Transient HTTP errors (408, 429, 5xx) are retried after each delay in ``pauses``, given in seconds. The task fails
    if the retries are exhausted or a connection drops. Files that return any other error status are skipped, so the
    ingest job logs them as missing. ``opener`` replaces ``urlopen``, for example to add credentials.
    """
    folder = scratch_folder(spark, "landing")
    write_file = folder.writer_for_tasks()

    def iter_chunks(response: HTTPResponse) -> Iterator[bytes]:
        yield from iter(partial(response.read, CHUNK_BYTES), b"")
        # Reading in chunks treats a prematurely closed connection as EOF, so check for truncation.
        if remaining_bytes := getattr(response, "length", None):
            raise IncompleteRead(b"", remaining_bytes)

    def request_with_retries(name: str) -> HTTPResponse | None:
        for delay in (*pauses, None):
            try:
                return opener(
                    f"{base_url.rstrip('/')}/{quote(name)}", timeout=TIMEOUT_SECONDS
                )
            except HTTPError as error:
                if error.code < 500 and error.code not in (
                    HTTPStatus.REQUEST_TIMEOUT,
                    HTTPStatus.TOO_MANY_REQUESTS,
                ):
                    return None
                if delay is None:
                    raise
                time.sleep(delay)

    def download_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch["file_name"].to_pylist():
                if (response := request_with_retries(name)) is not None:
                    with response:
                        write_file(name, iter_chunks(response))
            yield batch

    file_names_df = create_file_names_df(spark, names).repartition(
        connections, "file_name"
    )
    file_names_df.mapInArrow(download_partition, file_names_df.schema).write.format(
        "noop"
    ).mode("append").save()
    return folder.path
