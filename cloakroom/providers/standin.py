"""An in-process fake token service for test runs. Its tokens are trivially reversible and provide no security."""

from __future__ import annotations

import json
from http import HTTPStatus
from string import digits

# Substitutions for the digits 0-9: one for the ssn token group and one for all other groups.
_SSN_DIGITS = "7391508264"
_OTHER_DIGITS = "4820617395"

_FORWARD = {
    True: str.maketrans(digits, _SSN_DIGITS),
    False: str.maketrans(digits, _OTHER_DIGITS),
}
_BACKWARD = {
    True: str.maketrans(_SSN_DIGITS, digits),
    False: str.maketrans(_OTHER_DIGITS, digits),
}


class StandInService:
    """Implements the real wire format, but tokenizes by reversing the value and substituting its digits.

    A credential expires after ``calls_per_credential`` calls. With ``strict``, tokens that are empty or contain a
    control character are rejected individually.
    """

    def __init__(self, calls_per_credential: int = 2, strict: bool = False) -> None:
        self._calls_per_credential = calls_per_credential
        self._strict = strict
        self._calls_left = 0

    def authorize(self) -> str:
        self._calls_left = self._calls_per_credential
        return "stand-in"

    def call(self, direction: str, body: str, credential: str) -> tuple[int, str]:
        if self._calls_left == 0:
            return HTTPStatus.UNAUTHORIZED, '{"message": "credential expired"}'
        self._calls_left -= 1
        handler = self._tokenize if direction == "tokenize" else self._detokenize
        return HTTPStatus.OK, json.dumps([handler(item) for item in json.loads(body)])

    def _tokenize(self, item: dict[str, str]) -> dict[str, str]:
        return {
            "status": "ok",
            "token": item["data"][::-1].translate(
                _FORWARD[item["tokengroup"] == "ssn"]
            ),
        }

    def _detokenize(self, item: dict[str, str]) -> dict[str, str]:
        if self._strict and min(item["token"], default="") < " ":
            return {"status": "error", "reason": "value rejected"}
        return {
            "status": "ok",
            "data": item["token"][::-1].translate(
                _BACKWARD[item["tokengroup"] == "ssn"]
            ),
        }
