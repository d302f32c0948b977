"""Download files from the publisher into the bucket, each in the task that stores it.

The publisher is either a URL or a table of recorded HTTP responses.
"""

from __future__ import annotations

import hashlib
import io
import logging
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame
from pyspark.sql.functions import length, sha2

from airshed.sources.objects import (
    Record,
    flat_map_objects,
    flat_map_rows,
    open_object,
    put_object,
)

log = logging.getLogger(__name__)

# Default limit on concurrent downloads, regardless of cluster size.
MAX_CONNECTIONS = 8
TIMEOUT_SECONDS = 120

_RESPONSE_DDL = "file_name string, http_status int, size_bytes bigint, sha256 string"


def is_http_url(publisher: str | DataFrame) -> bool:
    return isinstance(publisher, str) and publisher.startswith(("http://", "https://"))


def store_recorded_responses(
    requests_df: DataFrame, responses_df: DataFrame, folder: str
) -> DataFrame:
    """Store each requested `file_name`'s response under its `object_key`, and return its metadata.

    Files without a response produce no row. If `requests_df` is broadcast, no payload is shuffled.
    """

    def store_response(content: BinaryIO, response: Record) -> Iterator[Record]:
        put_object(folder, response["object_key"], content)
        yield response

    metadata_exprs = {
        "size_bytes": length("payload").cast("long"),
        "sha256": sha2("payload", 256),
    }
    return flat_map_objects(
        responses_df.join(requests_df, "file_name").withColumns(metadata_exprs),
        store_response,
        _RESPONSE_DDL,
    )


def store_downloads(
    requests_df: DataFrame,
    base_url: str,
    folder: str,
    max_connections: int = MAX_CONNECTIONS,
) -> DataFrame:
    """Like `store_recorded_responses`, but download the files from `base_url`."""
    repartitioned_df = requests_df.repartition(max_connections, "file_name")
    return flat_map_rows(
        repartitioned_df,
        lambda file: download_file(file, base_url, folder),
        _RESPONSE_DDL,
    )


def download_catalog(url: str, folder: str, key: str) -> str:
    """Download the publisher's catalog and return its location.

    HTTP errors are raised so that an error page is never stored as the catalog.
    """
    with urllib.request.urlopen(url, timeout=TIMEOUT_SECONDS) as response:
        return put_object(folder, key, response)


def download_file(file: Record, base_url: str, folder: str) -> Iterator[Record]:
    """Stream one file into `folder` and yield its response metadata.

    HTTP error responses are stored too. If there is no response, nothing is yielded.
    """
    url = f"{base_url.rstrip('/')}/{urllib.parse.quote(file['file_name'], safe='')}"
    try:
        response = urllib.request.urlopen(url, timeout=TIMEOUT_SECONDS)
    except urllib.error.HTTPError as http_error:
        response = http_error
    except OSError as connection_error:
        log.warning("no reply for %s: %s", url, connection_error)
        return
    with response:
        location = put_object(folder, file["object_key"], response)
    with open_object(location) as stored_file:
        digest = hashlib.file_digest(stored_file, "sha256").hexdigest()
        size_bytes = stored_file.seek(0, io.SEEK_END)
    yield file | {
        "http_status": response.status,
        "size_bytes": size_bytes,
        "sha256": digest,
    }
