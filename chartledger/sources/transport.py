"""Transport layer for chart service requests."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any, NamedTuple
from urllib.error import HTTPError
from urllib.parse import quote_plus
from urllib.request import urlopen

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartledger.functions.text import encoded_key
from chartledger.sources.retries import Reply, SendFunction


class Transport(NamedTuple):
    send: SendFunction
    """Runs on executors and receives all columns of a prepared request."""
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df
    """Adds the columns that ``send`` needs to the requests. Must not add credentials, since rows may be persisted."""


def build_request_url(
    endpoint: str, method: Column | str, name: Column | str
) -> Column:
    """Build the request URL for an API method and an artist or tag, excluding the API key."""
    entity_type = F.substring_index(method, ".", 1)
    return F.format_string(
        "%s?method=%s&%s=%s&format=json",
        F.lit(endpoint),
        method,
        entity_type,
        encoded_key(name),
    )


def build_http_transport(
    endpoint: str, api_key: str, timeout: float = 30.0, opener: Callable = urlopen
) -> Transport:
    """Build an HTTP transport that looks up each request's ``name`` and redacts the API key from responses."""
    if not api_key:
        raise ValueError("the chart service needs an API key")
    quoted_key = quote_plus(api_key)

    def read_redacted_body(response: Any) -> str:
        return (
            response.read()
            .decode(errors="replace")
            .replace(quoted_key, "***")
            .replace(api_key, "***")
        )

    def send(request: Mapping[str, Any], attempt: int) -> Reply:
        try:
            with opener(
                f"{request['url']}&api_key={quoted_key}", timeout=timeout
            ) as response:
                return Reply(read_redacted_body(response))
        except HTTPError as exc:
            return Reply(read_redacted_body(exc), f"http {exc.code}")

    return Transport(
        send,
        lambda df: df.withColumn("url", build_request_url(endpoint, "method", "name")),
    )
