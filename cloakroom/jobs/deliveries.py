"""Write pair files outside a regular export, without modifying the ledger."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloakroom.keys import DOMAIN_TOKEN
from cloakroom.operators.lookup import lookup_join
from cloakroom.operators.pairs import (
    as_pairs,
    classify_tokens,
    pair_outcome,
    seen_tokens,
)
from cloakroom.operators.tokenize import resolve_stacked
from cloakroom.providers.base import TokenProvider
from cloakroom.rules import DETOKENIZE, Rule
from cloakroom.session import run_concurrently
from cloakroom.sinks.deliveries import (
    PAIR_HEADER,
    TRIGGER_TEXT,
    pair_file_name,
    pair_line,
    trigger_file_name,
)
from cloakroom.sinks.tables import write_tables
from cloakroom.sinks.text_files import write_small_files, write_text_files
from cloakroom.storage import AnyPath, Location, shared_folder


def rebuild_deliveries(
    ledger: DataFrame,
    runs: DataFrame,
    rules: Sequence[Rule],
    provider: TokenProvider,
    output_dir: AnyPath,
) -> DataFrame:
    """Regenerate the pair and trigger files for every completed run in ``<output_dir>/run-<id>/``.

    Returns the ``pairs`` table stored alongside them. Tokens that no longer resolve or cannot be written are listed
    in ``not_rebuilt`` and excluded from the record counts in the trigger files.
    """
    spark = ledger.sparkSession
    output = Location(spark, output_dir)
    run_files = runs.select(
        "run_id", "run_ts", pair_file_name(F.col("run_ts")).alias("filename")
    )
    run_count = runs.count()

    # Collect each token's run IDs into a set (bounded by the run count) so each token is resolved only once.
    delivered = lookup_join(
        ledger, run_files, ["run_id"], "left_semi", max_entries=run_count
    )
    tokens = delivered.groupBy(DOMAIN_TOKEN).agg(
        F.collect_set("run_id").alias("run_id")
    )
    resolved = resolve_stacked(tokens, rules, provider, DETOKENIZE).withColumn(
        "outcome", pair_outcome()
    )
    with shared_folder(spark).staging() as scratch, output.publishing() as staging:
        run_tokens = scratch.pin(resolved.withColumn("run_id", F.explode("run_id")))
        pairs = lookup_join(
            as_pairs(run_tokens),
            run_files.drop("run_ts"),
            ["run_id"],
            max_entries=run_count,
        )
        not_rebuilt = run_tokens.filter(F.col("outcome") != "new_pairs").select(
            "domain", "token", "run_id", "outcome"
        )
        run_concurrently(
            spark,
            lambda: _write_run_files(pairs, run_files, staging),
            lambda: write_tables(staging, pairs=pairs, not_rebuilt=not_rebuilt),
        )
    return (output / "pairs").read_table(pairs.schema)


def _write_run_files(pairs: DataFrame, runs: DataFrame, output_dir: Location) -> None:
    def build_run_path(filename: Column) -> Column:
        return F.concat(F.lit("run-"), "run_id", F.lit("/"), filename)

    file_names = runs.withColumn("name", build_run_path(F.col("filename")))
    lines = pairs.withColumn("line", pair_line())
    sort_columns = ["tokenised_data", "domain"]
    write_text_files(
        lines,
        output_dir,
        file_names,
        key="run_id",
        order_by=sort_columns,
        header=PAIR_HEADER,
    )
    runs_with_counts = runs.join(
        pairs.groupBy("run_id").count(), "run_id", "left"
    ).fillna(0, "count")
    trigger_text = F.format_string(TRIGGER_TEXT, "filename", "count")
    write_small_files(
        runs_with_counts,
        output_dir,
        build_run_path(trigger_file_name(F.col("run_ts"))),
        trigger_text,
    )


def split_writable_pairs(
    source: DataFrame,
    rules: Sequence[Rule],
    provider: TokenProvider,
    output_dir: AnyPath,
) -> DataFrame:
    """Write a table's pairs as text under ``<output_dir>/writable``, quarantining any that would corrupt a line.

    Returns the ``quarantine`` table, which is stored as Parquet to preserve every character.
    """
    spark = source.sparkSession
    output = Location(spark, output_dir)
    with shared_folder(spark).staging() as scratch, output.publishing() as staging:
        classified = scratch.pin(
            classify_tokens(seen_tokens(source, rules), rules, provider)
        )
        unwritable = as_pairs(classified, "unwritable")
        unwritable.write.parquet(str(staging / "quarantine"))
        as_pairs(classified).select(pair_line()).write.text(str(staging / "writable"))
    return (output / "quarantine").read_table(unwritable.schema)
