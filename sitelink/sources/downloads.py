"""Copying one remote file inside a task."""

import http.client
import urllib.error
import urllib.parse
import urllib.request
from contextlib import closing
from dataclasses import dataclass
from time import sleep
from typing import BinaryIO

from sitelink import storage

NOT_FOUND = "not_found"


@dataclass(frozen=True)
class RetryPolicy:
    """How long a download may stall, how often it is tried, and the first of its ever longer pauses."""

    timeout_seconds: float = 30.0
    n_attempts: int = 3
    first_pause_seconds: float = 1.0


def download(
    base_url: str, file_name: str, location: str, patience: RetryPolicy
) -> tuple[int | None, str | None]:
    """Copy a file under an HTTP(S) address or a folder to `location`. Returns its size or the last error.

    Files appear whole or not at all, so one that is already there is not fetched again.
    """
    if ".." in file_name.split("/") or file_name.endswith("/"):
        return None, "unsafe_name"
    if (n_bytes := storage.file_size(location)) is not None:
        return n_bytes, None
    failure = None
    for attempt in range(patience.n_attempts):
        sleep(patience.first_pause_seconds * (2**attempt - 1))
        try:
            with closing(
                _open_download(base_url, file_name, patience.timeout_seconds)
            ) as source:
                return storage.write_atomically(location, source), None
        except FileNotFoundError:
            return None, NOT_FOUND
        except (OSError, http.client.HTTPException) as error:
            failure = f"{type(error).__name__}: {error}"
    return None, failure


def _open_download(base_url: str, file_name: str, timeout_seconds: float) -> BinaryIO:
    if not base_url.startswith(("http://", "https://")):
        return storage.open_file(storage.join(base_url, file_name))
    url = storage.join(base_url, urllib.parse.quote(file_name))
    request = urllib.request.Request(url, headers={"User-Agent": "sitelink"})
    try:
        return _LengthCheckedResponse(
            urllib.request.urlopen(request, timeout=timeout_seconds)
        )
    except urllib.error.HTTPError as error:
        if error.code == http.HTTPStatus.NOT_FOUND:
            raise FileNotFoundError(url) from error
        raise


@dataclass(frozen=True)
class _LengthCheckedResponse:
    """An HTTP body that fails when it ends early; plain reads would pass a dropped connection as its end."""

    response: http.client.HTTPResponse

    def read(self, n_bytes: int) -> bytes:
        chunk = self.response.read(n_bytes)
        if not chunk and self.response.length:
            raise http.client.IncompleteRead(b"", self.response.length)
        return chunk

    def close(self) -> None:
        self.response.close()
