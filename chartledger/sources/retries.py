"""Request retries with exponential backoff. Runs on executors."""

from __future__ import annotations

import json
import sys
import time
from collections.abc import Callable, Mapping
from typing import Any, NamedTuple

from pyspark import cloudpickle

# Serialize this module with each task so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Reply(NamedTuple):
    """The result of one request attempt: the raw body and the transport error, either of which may be absent."""

    body: str | None
    error: str | None = None
    response_id: int | None = None
    """Set by transports that assign their own ids; otherwise an id is assigned on landing."""


SendFunction = Callable[[Mapping[str, Any], int], Reply | None]
"""Sends a request, given the 1-based attempt number. Returns None if no further attempt can be made."""


def send_with_retries(
    send: SendFunction, request: Mapping[str, Any], retries: int, pause: float
) -> tuple[Reply, int, bool]:
    """Send a request and return ``(last reply, attempt count, succeeded)``. ``pause`` doubles on each retry."""
    last_reply = Reply(None, "not attempted")
    attempt_count = 0
    for attempt in range(1, retries + 2):
        if attempt > 1 and pause:
            time.sleep(pause * 2 ** (attempt - 2))
        try:
            reply = send(request, attempt)
        except Exception as exc:
            # Record only the exception type: the message may include a URL containing the API key.
            reply = Reply(None, type(exc).__name__)
        if reply is None:
            break
        last_reply, attempt_count = reply, attempt
        if _is_successful_reply(reply):
            return last_reply, attempt_count, True
    return last_reply, attempt_count, False


def _is_successful_reply(reply: Reply) -> bool:
    if reply.error is not None or reply.body is None:
        return False
    try:
        # ``int`` rejects NaN and Infinity, which Python accepts by default although they are not valid JSON.
        document = json.loads(reply.body, parse_int=str, parse_constant=int)
    except (ValueError, RecursionError):
        return False
    return isinstance(document, dict) and document.get("error") is None
