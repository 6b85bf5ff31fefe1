"""Per-task client for a batch token service."""

from __future__ import annotations

import json
from http import HTTPStatus
from typing import Protocol

from cloakroom.rules import Direction


class ServiceError(RuntimeError):
    """A service call failed. The message never includes a body, since bodies contain plaintext values."""


class TokenService(Protocol):
    """Transport interface for a token service. It is pickled, and each task works with its own copy."""

    def authorize(self) -> str:
        """Obtain a fresh credential."""

    def call(self, direction: str, body: str, credential: str) -> tuple[int, str]:
        """Send a JSON array to ``"tokenize"`` or ``"detokenize"``; return the HTTP status and body."""


class ServiceClient:
    """Client that caches a credential until it expires and matches responses to request items."""

    def __init__(
        self,
        service: TokenService,
        direction: Direction,
        expired_message: str,
        ok_status: str = "ok",
    ) -> None:
        self._service = service
        self._direction = direction
        self._expired_message = expired_message
        self._ok_status = ok_status
        self._credential: str | None = None

    def ask(self, items: list[dict[str, str | None]]) -> list[str | None]:
        """Return one result per item, in order, with ``None`` for rejected or null inputs. Null inputs are not sent."""
        input_field = self._direction.question
        non_null_items = [item for item in items if item[input_field] is not None]
        results = iter(self._exchange(non_null_items) if non_null_items else ())
        return [None if item[input_field] is None else next(results) for item in items]

    def _exchange(self, items: list[dict[str, str | None]]) -> list[str | None]:
        responses = _parse_objects(self._send(json.dumps(items, separators=(",", ":"))))
        if responses is None:
            raise ServiceError(
                "the token service did not answer with a JSON array of objects"
            )
        # Responses are matched to request items only by position, so a missing one would misalign every later token.
        if len(responses) != len(items):
            raise ServiceError(
                f"the token service answered {len(responses)} of {len(items)} items"
            )
        output_field = self._direction.answer
        results = (
            entry.get(output_field) if entry.get("status") == self._ok_status else None
            for entry in responses
        )
        return [None if result is None else str(result) for result in results]

    def _send(self, body: str) -> str:
        if self._credential is None:
            self._credential = self._service.authorize()
        status, response_body = self._service.call(
            self._direction.name, body, self._credential
        )
        if status == HTTPStatus.UNAUTHORIZED and self._expired_message in response_body:
            self._credential = self._service.authorize()
            status, response_body = self._service.call(
                self._direction.name, body, self._credential
            )
        if status != HTTPStatus.OK:
            raise ServiceError(
                f"the token service refused a {self._direction.name} call with HTTP {status}"
            )
        return response_body


def _parse_objects(body: str) -> list[dict] | None:
    try:
        parsed = json.loads(body, strict=False)
    except ValueError:
        return None
    return (
        parsed
        if isinstance(parsed, list) and all(isinstance(item, dict) for item in parsed)
        else None
    )
