"""Fetching paged, rate-limited HTTP feeds from the executors, one request row at a time."""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from http import HTTPStatus
from http.client import HTTPException
from itertools import count
from typing import Any, NamedTuple
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from weirhouse.session import register_module_by_value
from weirhouse.sources.tables import as_struct

register_module_by_value(__name__)

NO_ANSWER = 0
PAGE_SCHEMA = (
    "account_id bigint, request_day date, page int, http_status int, throttled bigint, "
    "records int, body string"
)

_RATE_WINDOW_SECONDS = 15 * 60
_BATCH_CHARACTERS = 16 << 20


class Response(NamedTuple):
    """An HTTP status, or `NO_ANSWER`, and the text that came with it."""

    status: int
    body: str | None = None


class Transport:
    """The way to an API. `get` runs on executors and must be picklable."""

    def prepare(self, requests: DataFrame) -> DataFrame:
        """Join to the requests whatever else `get` needs, such as each account's token."""
        return requests

    def get(self, request: Mapping[str, Any], page: int, attempt: int) -> Response:
        """Make one attempt, counted from 0, at one page of a request row."""
        raise NotImplementedError


@dataclass(frozen=True)
class HttpTransport(Transport):
    """GET requests to a URL template with fields such as `{after_epoch}` and `{page}`.

    A request's `access_token` column, if it has one, is sent as a bearer token.
    """

    url_template: str
    timeout_seconds: float = 30

    def get(self, request: Mapping[str, Any], page: int, attempt: int) -> Response:
        call = Request(self.url_template.format(**request, page=page))
        if token := request.get("access_token"):
            call.add_unredirected_header("Authorization", f"Bearer {token}")
        try:
            with urlopen(call, timeout=self.timeout_seconds) as answer:
                return Response(answer.status or HTTPStatus.OK, answer.read().decode())
        except HTTPError as error:
            return Response(error.code)
        except (OSError, HTTPException, UnicodeDecodeError):
            return Response(NO_ANSWER)


@dataclass(frozen=True)
class FetchPolicy:
    """How hard an API may be pressed.

    After status 429 a task pauses for `pause_seconds`, by default until just after the next
    quarter hour, when rate limits commonly reset.
    """

    max_concurrency: int = 4
    max_retries: int = 5
    pause_seconds: float | None = None

    def pause(self, now: float) -> float:
        """Seconds to wait after being throttled at an epoch time."""
        if self.pause_seconds is not None:
            return self.pause_seconds
        return _RATE_WINDOW_SECONDS - now % _RATE_WINDOW_SECONDS + 15


@dataclass(frozen=True)
class PaginationConfig:
    """Where a body keeps its records (`None`: it is the array), and how many fill a page."""

    records_field: str | None = None
    page_size: int | None = None

    def count_records(self, body: str | None) -> int | None:
        """The number of records, or `None` unless the body is well-formed and has their array."""
        try:
            records = json.loads(body, parse_constant=_reject_constant)
            if self.records_field:
                records = records[self.records_field]
        except (ValueError, TypeError, KeyError, RecursionError):
            return None
        return len(records) if isinstance(records, list) else None

    def continues_after(self, records: int | None) -> bool:
        """Whether a page with that many records is followed by another."""
        return self.page_size is not None and (records or 0) >= self.page_size


def fetch_pages(
    requests: DataFrame,
    transport: Transport,
    paging: PaginationConfig,
    policy: FetchPolicy,
    stop_at_failure: bool = False,
) -> DataFrame:
    """Fetch every page of each `account_id, request_day` row, giving rows of `PAGE_SCHEMA`.

    `records` is null for a page that failed. With `stop_at_failure`, an account's days are taken in
    order and none is asked for after a failed one. Each evaluation calls the API anew, so store the
    result before using it.
    """
    schema = as_struct(PAGE_SCHEMA)
    day = ["account_id", "request_day"]
    fetch = partial(_fetch_request_pages, transport.get, paging, policy)
    fetch_all = partial(_fetch_batches, fetch, to_arrow_schema(schema), stop_at_failure)
    return (
        transport.prepare(requests)
        .repartition(
            policy.max_concurrency, *(["account_id"] if stop_at_failure else day)
        )
        .sortWithinPartitions(day)
        .mapInArrow(fetch_all, schema)
    )


def _fetch_batches(
    fetch: Callable[[dict], Iterator[dict]],
    schema: pa.Schema,
    stop_at_failure: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    failed = set()
    for batch in batches:
        pages, characters = [], 0
        for request in batch.to_pylist():
            for page in () if request["account_id"] in failed else fetch(request):
                if stop_at_failure and page["records"] is None:
                    failed = {request["account_id"]}
                pages.append(page)
                characters += len(page["body"] or "")
                if characters >= _BATCH_CHARACTERS:
                    yield pa.RecordBatch.from_pylist(pages, schema)
                    pages, characters = [], 0
        yield pa.RecordBatch.from_pylist(pages, schema)


def _fetch_request_pages(
    get: Callable[[dict, int, int], Response],
    paging: PaginationConfig,
    policy: FetchPolicy,
    request: dict,
) -> Iterator[dict]:
    for page in count(1):
        throttled = 0
        while (
            response := get(request, page, throttled)
        ).status == HTTPStatus.TOO_MANY_REQUESTS:
            throttled += 1
            if throttled > policy.max_retries:
                break
            time.sleep(policy.pause(time.time()))
        records = (
            paging.count_records(response.body)
            if response.status == HTTPStatus.OK
            else None
        )
        yield {
            "account_id": request["account_id"],
            "request_day": request["request_day"],
            "page": page,
            "http_status": response.status,
            "throttled": throttled,
            "records": records,
            "body": response.body,
        }
        if not paging.continues_after(records):
            return


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")
