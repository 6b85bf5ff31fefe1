"""Providers map plaintext values to tokens and back. Every job accepts any provider."""

from cloakroom.providers.base import TokenProvider
from cloakroom.providers.client import ServiceError, TokenService
from cloakroom.providers.https import HttpsTokenService
from cloakroom.providers.keyed import CipherProvider, DigestProvider
from cloakroom.providers.remembering import RememberingProvider
from cloakroom.providers.service import ServiceProvider
from cloakroom.providers.standin import StandInService
from cloakroom.providers.vault import VaultProvider

__all__ = [
    "CipherProvider",
    "DigestProvider",
    "HttpsTokenService",
    "RememberingProvider",
    "ServiceError",
    "ServiceProvider",
    "StandInService",
    "TokenProvider",
    "TokenService",
    "VaultProvider",
]
