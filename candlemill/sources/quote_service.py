"""A client for a quote service that serves payloads as JSON over HTTP."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from http import HTTPStatus
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import Request, urlopen

from candlemill.schemas import PAYLOAD_ARRAYS
from candlemill.sources.providers import ProviderError


@dataclass(frozen=True)
class QuoteServiceClient:
    """Sends a GET request to ``url`` with ``{symbol}``, ``{start}`` and ``{end}`` substituted.

    The response body is an object with the six payload arrays, or ``null``. An unknown symbol (404)
    is treated as no data. An auth error (401 or 403) fails the job, since it would affect every symbol.
    All other failures, including a body with an ``error``, raise :class:`ProviderError` with the
    service's ``Retry-After`` delay, if any.
    """

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 30.0
    longest_pause_seconds: float = 300.0

    def __call__(
        self, symbol: str, start: date, end: date
    ) -> dict[str, list | None] | None:
        request_url = self.url.format(
            symbol=quote(symbol, safe=""), start=start.isoformat(), end=end.isoformat()
        )
        try:
            with urlopen(
                Request(request_url, headers=dict(self.headers)),
                timeout=self.timeout_seconds,
            ) as response:
                return _parse_payload(response.read())
        except HTTPError as error:
            if error.code == HTTPStatus.NOT_FOUND:
                return None
            if error.code in (HTTPStatus.UNAUTHORIZED, HTTPStatus.FORBIDDEN):
                raise PermissionError(
                    f"the quote service refused access with status {error.code}"
                ) from None
            retry_after = error.headers.get("Retry-After", "")
            pause_seconds = (
                min(int(retry_after), self.longest_pause_seconds)
                if retry_after.isdecimal()
                else 0
            )
            raise ProviderError(
                f"status {error.code}: {error.reason}", pause_seconds=pause_seconds
            ) from error
        except (OSError, HTTPException) as error:
            raise ProviderError(f"no answer: {error}") from error


def _parse_payload(body: bytes) -> dict[str, list | None] | None:
    try:
        parsed = json.loads(body)
        if parsed is None:
            return None
        if parsed.get("error") is not None:
            raise ProviderError(str(parsed["error"]))
        if parsed.keys().isdisjoint(PAYLOAD_ARRAYS):
            raise ValueError("expected the arrays of a price history")
        return {
            name: _parse_numeric_array(parsed.get(name), whole=name == "timestamp")
            for name in PAYLOAD_ARRAYS
        }
    except (AttributeError, OverflowError, ValueError) as error:
        raise ProviderError(f"malformed answer: {error}") from error


def _parse_numeric_array(values: object, whole: bool) -> list | None:
    if values is None:
        return None
    allowed_types = {int, type(None)} if whole else {int, float, type(None)}
    if not isinstance(values, list) or not set(map(type, values)) <= allowed_types:
        raise ValueError("expected an array of numbers")
    if whole and any(value.bit_length() > 63 for value in values if value):
        raise OverflowError("a timestamp needs more than 64 bits")
    return (
        values
        if whole
        else [None if value is None else float(value) for value in values]
    )
