"""Store service client that fetches one store per request. This code runs on the executors."""

from __future__ import annotations

import json
import time
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from http.client import HTTPException
from typing import Protocol
from urllib import request
from urllib.error import HTTPError

# Only throttled requests are retried, with exponential backoff of 2, 4, 8, 16 and 32 seconds.
HTTP_TOO_MANY_REQUESTS = 429
MAX_ATTEMPTS = 5
BACKOFF_BASE = 2

ServiceResponse = tuple[int | None, str | None]


class StoreService(Protocol):
    """A source of store records, numbered from 0. Implementations must be picklable."""

    def store_count(self) -> int: ...

    def fetch(self, store_number: int) -> ServiceResponse:
        """Return the status code and body for one request. The status is None if the connection failed."""

    def wait(self, seconds: float) -> None: ...


@dataclass(frozen=True)
class HttpStoreService:
    """HTTP store service client. `store_url` has a `{}` placeholder for the store number; `headers` has the API key."""

    store_url: str
    count_url: str
    count_field: str = "number_stores"
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 30.0

    def store_count(self) -> int:
        status, body = self._get(self.count_url)
        if status is None or status >= 400:
            raise ConnectionError(
                f"could not get the number of stores (status {status}): {body}"
            )
        return int(json.loads(body)[self.count_field])

    def fetch(self, store_number: int) -> ServiceResponse:
        return self._get(self.store_url.format(store_number))

    def wait(self, seconds: float) -> None:
        time.sleep(seconds)

    def _get(self, url: str) -> ServiceResponse:
        try:
            http_request = request.Request(url, headers=dict(self.headers))
            with request.urlopen(
                http_request, timeout=self.timeout_seconds
            ) as response:
                return response.status, response.read().decode(errors="replace")
        except HTTPError as error:
            return error.code, str(error.reason)
        except (OSError, HTTPException) as error:
            return None, str(error)


def fetch_with_retries(
    service: StoreService, store_number: int
) -> Iterator[tuple[int, int | None, str | None]]:
    """Fetch one store, retrying with backoff while throttled. Yield (attempt, status code, body) for each attempt."""
    for attempt in range(1, MAX_ATTEMPTS + 1):
        status, body = service.fetch(store_number)
        yield attempt, status, body
        if status != HTTP_TOO_MANY_REQUESTS:
            return
        service.wait(BACKOFF_BASE**attempt)
