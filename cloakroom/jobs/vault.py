"""Vault maintenance jobs: issue missing tokens, sync with the master and archive unused entries."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloakroom.functions.times import format_run_timestamp, timestamp_ntz_literal
from cloakroom.jobs.tables import RowCountMismatchError
from cloakroom.keys import TOKEN_KEY, VALUE_KEY
from cloakroom.operators.lookup import lookup_join
from cloakroom.operators.retention import classify_token_states
from cloakroom.operators.tables import unpivot_values, union_batches
from cloakroom.operators.vault import master_by_token, repair
from cloakroom.providers.base import TokenProvider
from cloakroom.providers.vault import tokens_by_value
from cloakroom.rules import TOKENIZE, Rule, validate_rules
from cloakroom.sinks.tables import VersionedTable, publish_table
from cloakroom.storage import (
    AnyPath,
    Location,
    checkpoint,
    observe_metrics,
    shared_folder,
)


class TokenCollisionError(RuntimeError):
    """Raised when a provider's tokens would not map back to their values. No tokens are inserted."""


def issue_tokens(
    df: DataFrame,
    rules: Sequence[Rule],
    vault: VersionedTable,
    provider: TokenProvider,
    source: str,
    run_ts: datetime,
) -> DataFrame:
    """Insert a token for each cleaned value that has none in the vault, skipping values the provider rejects.

    The insert is atomic, so an interrupted run leaves no rows that could conflict with a retry. Returns each
    ``tokengroup`` and ``original_value`` that now has a token, with the token in ``known_token`` or ``new_token``.
    """
    validate_rules(rules, df.columns)
    snapshot_df = vault.read()
    grouped_values = unpivot_values(df, rules).dropna(subset="data").groupBy(*VALUE_KEY)
    values_df = grouped_values.agg(F.min("tokentemplate").alias("tokentemplate")).join(
        tokens_by_value(snapshot_df).withColumnRenamed("token", "known_token"),
        VALUE_KEY,
        "left",
    )
    with shared_folder(df.sparkSession).staging() as staging_dir:
        resolved_df = staging_dir.pin(
            provider.resolve(values_df.filter(F.col("known_token").isNull()), TOKENIZE)
        )
        issued_df = resolved_df.dropna(subset="token")
        _check_token_collisions(issued_df, snapshot_df)
        audit_columns = {
            "original_value": F.col("data"),
            "source": F.lit(source),
            "load_date": timestamp_ntz_literal(run_ts),
        }
        null_columns = {
            field.name: F.lit(None).cast(field.dataType)
            for field in snapshot_df.drop(*issued_df.columns).schema
        }
        entries_df = issued_df.withColumns({**null_columns, **audit_columns})
        inserted_df = vault.append(
            entries_df, f"issued-{format_run_timestamp(run_ts)}-{uuid.uuid4().hex}"
        )
    reused_df = values_df.dropna(subset="known_token").selectExpr(
        "tokengroup", "data AS original_value", "known_token"
    )
    return union_batches(
        [
            reused_df,
            inserted_df.select(
                "tokengroup", "original_value", F.col("token").alias("new_token")
            ),
        ]
    )


def _check_token_collisions(issued_df: DataFrame, vault: DataFrame) -> None:
    token = F.col("token")
    new_tokens_df = issued_df.select(
        *TOKEN_KEY, ((token == "") | (token == F.col("data"))).alias("useless")
    )
    grouped_tokens = union_batches([new_tokens_df, vault.select(*TOKEN_KEY)]).groupBy(
        *TOKEN_KEY
    )
    flagged_df = grouped_tokens.agg(
        (F.bool_or("useless") | ((F.count("useless") > 0) & (F.count("*") > 1))).alias(
            "bad"
        )
    )
    if invalid_count := flagged_df.filter("bad").count():
        raise TokenCollisionError(
            f"{invalid_count} new tokens are empty, equal to their value or already in use"
        )


def repair_vault(
    master: DataFrame,
    vault: DataFrame,
    target: VersionedTable,
    report_dir: AnyPath,
    attributes: Sequence[str],
    run_ts: datetime,
) -> DataFrame:
    """Merge ``master`` into ``vault`` and write the result as the next version of ``target``.

    ``vault`` may have been read from ``target``. Tokens with conflicting master rows are skipped and listed in
    ``report_dir``. Returns every stored row with its ``action``.
    """
    master_tokens_df = checkpoint(master_by_token(master))
    skipped_dir = (
        Location(master.sparkSession, report_dir)
        / f"skipped_{format_run_timestamp(run_ts)}"
    )
    if not skipped_dir.exists():
        publish_table(
            master_tokens_df.filter(F.col("master").isNull()).select(
                "tokengroup", "token"
            ),
            skipped_dir,
        )
    merged_df = repair(
        vault,
        master_tokens_df,
        attributes,
        {"load_date": timestamp_ntz_literal(run_ts), "source": F.lit("reconcile")},
    )
    return target.merge(merged_df, f"repaired-{format_run_timestamp(run_ts)}")


def archive_unused_entries(
    vault: VersionedTable,
    used_df: DataFrame,
    cutoff: datetime,
    archive_dir: AnyPath,
    run_ts: datetime,
) -> DataFrame:
    """Move the rows of retired tokens to an archive and return the states from :func:`classify_token_states`.

    The retired ``rows`` and all ``states`` are first written to ``<archive_dir>/<yyyyMMddHHmmss>/``. The vault is
    replaced only after its new version is fully written and the retained and archived row counts sum to the original
    count. Rerunning completes an interrupted run.
    """
    snapshot_df = vault.read()
    version_name = f"retired-{format_run_timestamp(run_ts)}"
    archive = Location(snapshot_df.sparkSession, archive_dir) / format_run_timestamp(
        run_ts
    )

    def join_retired_tokens(states_df: DataFrame, how: str) -> DataFrame:
        retired_df = states_df.filter(F.col("state") == "retired").select("token")
        return lookup_join(
            snapshot_df, retired_df, ["token"], how, max_entries=retired_df.count()
        ).select(*snapshot_df.columns)

    if not archive.exists():
        with shared_folder(
            archive.spark
        ).staging() as staging_dir, archive.publishing() as tmp_dir:
            states_df = publish_table(
                classify_token_states(snapshot_df, used_df, cutoff, staging_dir),
                tmp_dir / "states",
            )
            publish_table(join_retired_tokens(states_df, "left_semi"), tmp_dir / "rows")
    states_df = (archive / "states").read_table(
        "token string, vault_rows bigint, state string"
    )
    retained_df, metrics = observe_metrics(
        join_retired_tokens(states_df, "left_anti"), F.count("*").alias("rows")
    )

    def validate_row_counts() -> None:
        archived_count = (archive / "rows").read_table(snapshot_df.schema).count()
        total_count = snapshot_df.count()
        if metrics.get["rows"] + archived_count != total_count:
            raise RowCountMismatchError(
                f"{metrics.get['rows']} kept and {archived_count} archived rows do not add up to {total_count}"
            )

    vault.replace(retained_df, version_name, validate_row_counts)
    return states_df
