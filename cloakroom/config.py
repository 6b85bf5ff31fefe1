"""Job settings from a TOML file; ``examples/jobs.toml`` shows all of them."""

from __future__ import annotations

import os
import tomllib
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cloakroom.providers import (
    CipherProvider,
    HttpsTokenService,
    RememberingProvider,
    ServiceProvider,
    StandInService,
    TokenProvider,
    VaultProvider,
)
from cloakroom.rules import Rule
from cloakroom.session import local_table
from cloakroom.sources.database import Database, Split
from cloakroom.sources.lines import DETECT
from cloakroom.sources.tables import SCHEMAS
from cloakroom.storage import Location


class ConfigError(ValueError):
    """Raised when a setting is missing or invalid."""


class Settings(Mapping[str, Any]):
    """A read-only TOML table. Values written as ``{ env = "NAME" }`` are resolved from the environment on access."""

    def __init__(self, values: Mapping[str, Any], prefix: str = "") -> None:
        self._values = values
        self._prefix = prefix

    @classmethod
    def load(cls, path: Path) -> Settings:
        return cls(tomllib.loads(path.read_text(encoding="utf-8")))

    def __getitem__(self, name: str) -> Any:
        if name not in self._values:
            raise ConfigError(f"the setting {self._prefix}{name} is missing")
        value = self._values[name]
        if not isinstance(value, dict):
            return value
        if value.keys() != {"env"}:
            return Settings(value, f"{self._prefix}{name}.")
        if value["env"] not in os.environ:
            raise ConfigError(
                f"{self._prefix}{name} needs the environment variable {value['env']}"
            )
        return os.environ[value["env"]]

    def __contains__(self, name: object) -> bool:
        return name in self._values

    def __iter__(self) -> Iterator[str]:
        return iter(self._values)

    def __len__(self) -> int:
        return len(self._values)

    def get(self, name: str, default: Any = None) -> Any:
        return self[name] if name in self else default

    def given(self, *names: str) -> dict[str, Any]:
        """Return the optional settings in ``names`` that are present, for use as keyword arguments."""
        return {name: self[name] for name in names if name in self}


def open_source(
    spark: SparkSession, config: Settings, snapshot_dir: Location | None = None
) -> DataFrame:
    """Read a ``parquet`` path, or a ``table`` or ``query`` from a JDBC ``url``, with an optional ``where`` filter.

    Jobs that read the source more than once should pass ``snapshot_dir`` so the database is queried only once.
    """
    if "parquet" in config:
        return spark.read.parquet(config["parquet"]).filter(config.get("where", "true"))
    database = Database(
        config["url"],
        {name: str(value) for name, value in config.get("options", {}).items()},
    )
    partitioning = Split(**config["split"]) if "split" in config else None
    if "query" in config:
        df = database.query(spark, config["query"], partitioning)
    else:
        df = database.table(spark, config["table"], partitioning)
    df = df.filter(config.get("where", "true"))
    return snapshot_dir.pin(df) if snapshot_dir else df


def open_provider(spark: SparkSession, config: Settings) -> TokenProvider:
    match config["kind"]:
        case "service":
            urls = [
                config[name] for name in ("auth_url", "tokenize_url", "detokenize_url")
            ]
            service = HttpsTokenService(
                *urls, dict(config["auth_headers"]), **config.given("timeout_seconds")
            )
            options = config.given(
                "batch_items", "callers", "expired_message", "ok_status"
            )
            provider = ServiceProvider(service, **options)
            return (
                RememberingProvider(provider, config["answers_dir"])
                if "answers_dir" in config
                else provider
            )
        case "vault":
            return VaultProvider(open_source(spark, config["source"]))
        case "cipher":
            key = bytes.fromhex(config["key"])
            tweak = config.get("tweak", "").encode()
            return CipherProvider(key, tweak, **config.given("length"))
        case "stand-in":
            return ServiceProvider(StandInService())
        case other:
            raise ConfigError(f"unknown kind of provider: {other!r}")


def read_rules(job_config: Settings) -> list[Rule]:
    return [Rule(**rule) for rule in job_config["rules"]]


def read_feed_specs(spark: SparkSession, job_config: Settings) -> DataFrame:
    """Return a job's ``files`` as a DataFrame of feed specs, assigning ``file_id`` in list order."""
    defaults = {
        "input_path": "",
        "output_path": "",
        "encoding": job_config.get("encoding", DETECT),
    }
    specs = [
        Settings({**defaults, **file_config, "file_id": file_id}, f"files[{file_id}].")
        for file_id, file_config in enumerate(job_config["files"], 1)
    ]
    return local_table(spark, specs, f"{SCHEMAS['feed_specs']}, encoding string")
