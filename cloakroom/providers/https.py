"""HTTPS transport for a token service that uses bearer authentication."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from http import HTTPStatus
from urllib.error import HTTPError
from urllib.request import Request, urlopen

from cloakroom.providers.client import ServiceError


@dataclass(frozen=True)
class HttpsTokenService:
    """Posts ``auth_headers`` to ``auth_url`` to obtain an ``access_token``. Certificates are always verified."""

    auth_url: str
    tokenize_url: str
    detokenize_url: str
    auth_headers: Mapping[str, str] = field(repr=False)
    timeout_seconds: float = 60.0

    def __post_init__(self) -> None:
        if not all(
            url.startswith("https://")
            for url in (self.auth_url, self.tokenize_url, self.detokenize_url)
        ):
            raise ValueError(
                "clear values and credentials may only be sent to https:// addresses"
            )

    def authorize(self) -> str:
        status, response_body = self._post(self.auth_url, "", self.auth_headers)
        if status != HTTPStatus.OK:
            raise ServiceError(
                f"the request for a credential was refused with HTTP {status}"
            )
        return json.loads(response_body)["access_token"]

    def call(self, direction: str, body: str, credential: str) -> tuple[int, str]:
        url = self.tokenize_url if direction == "tokenize" else self.detokenize_url
        return self._post(
            url,
            body,
            {
                "Authorization": f"Bearer {credential}",
                "Content-Type": "application/json",
            },
        )

    def _post(self, url: str, body: str, headers: Mapping[str, str]) -> tuple[int, str]:
        request = Request(url, data=body.encode(), method="POST")
        for name, value in headers.items():
            request.add_unredirected_header(name, value)
        try:
            with urlopen(request, timeout=self.timeout_seconds) as response:
                return response.status, response.read().decode()
        except HTTPError as error:
            return error.code, error.read().decode(errors="replace")
