"""Build token service requests and analyze the raw request/response log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloakroom.functions.evaluation import evaluate_once
from cloakroom.functions.payloads import BATCH_ITEMS, decode_items, encode_items
from cloakroom.functions.times import month_start
from cloakroom.keys import REQUEST_KEY
from cloakroom.operators.ordering import number_rows
from cloakroom.operators.tables import unpivot_values
from cloakroom.rules import TOKENIZE, Rule

_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
_QUANTILE_ACCURACY = 10_000


def build_request_batches(
    df: DataFrame, rules: Sequence[Rule], order_by: str, size: int = BATCH_ITEMS
) -> DataFrame:
    """Batch the distinct cleaned values into JSON request bodies of at most ``size`` items, in first-seen order."""
    values = unpivot_values(df, rules, order_by).dropna(subset="data")
    requests = values.groupBy(*REQUEST_KEY).agg(F.min(order_by).alias("first_seen"))
    numbered_df = number_rows(
        requests,
        ["first_seen", "data", "tokentemplate"],
        "item_no",
        within=["tokengroup"],
    )
    item = F.struct("data", "tokengroup", "tokentemplate").alias("item")
    batch_no = F.call_function("div", F.col("item_no") - 1, F.lit(size)) + 1
    batches = numbered_df.groupBy("tokengroup", batch_no.alias("batch_no")).agg(
        F.sort_array(F.collect_list(F.struct("item_no", item)))["item"].alias("items")
    )
    return batches.select(
        "tokengroup",
        "batch_no",
        F.size("items").alias("item_count"),
        F.element_at("items", 1)["data"].alias("first_data"),
        F.element_at("items", -1)["data"].alias("last_data"),
        encode_items(F.col("items")).alias("body"),
    )


def parse_calls(calls: DataFrame) -> DataFrame:
    """Parse request and response bodies into the ``asked`` and ``replies`` arrays, and add a ``usable`` flag.

    Request and response items are matched only by position, so both arrays must be complete and of equal length.
    """
    request_items = decode_items(F.col("request_body"), "tokengroup", "data", "token")
    response_items = F.when(
        _succeeded(), decode_items(F.col("response_body"), "status", "data", "token")
    )
    parsed_df = calls.withColumn("asked", evaluate_once(request_items)).withColumn(
        "replies", evaluate_once(response_items)
    )
    return parsed_df.withColumn(
        "usable",
        F.coalesce(F.array_size("asked") == F.array_size("replies"), F.lit(False)),
    )


def garbled_calls(calls: DataFrame) -> DataFrame:
    """Return HTTP 200 calls with a malformed body or mismatched request and response item counts."""
    return (
        parse_calls(calls.filter(_succeeded()))
        .filter(~F.col("usable"))
        .select(*calls.columns)
    )


def explode_call_items(calls: DataFrame) -> DataFrame:
    """Explode calls into one row per request item, taking ``data`` and ``token`` from whichever body contains them.

    Items from calls that are not ``usable`` have a null response value and ``status``.
    """
    response_items = (
        F.when(F.col("usable"), F.col("replies")).otherwise(F.array()).alias("replies")
    )
    item_pairs = F.posexplode(F.arrays_zip("asked", response_items)).alias(
        "index", "exchange"
    )
    request = F.col("exchange.asked")
    response = F.col("exchange.replies")
    items = parse_calls(calls).select(
        "call_id", "direction", "sent_at", "usable", item_pairs
    )
    return items.select(
        "call_id",
        (F.col("index") + 1).alias("item_no"),
        "direction",
        request["tokengroup"].alias("tokengroup"),
        _by_direction(request["data"], response["data"]).alias("data"),
        _by_direction(response["token"], request["token"]).alias("token"),
        response["status"].alias("status"),
        "sent_at",
        "usable",
    )


def pair_items_with_replies(calls: DataFrame) -> DataFrame:
    """Pair each request item from a usable call with its response, including rejected items."""
    return explode_call_items(calls).filter("usable").drop("sent_at", "usable")


def extract_vault_entries(calls: DataFrame) -> DataFrame:
    """Convert successful responses to vault entries, using the call's ``sent_at`` as ``load_date``."""
    successful_items = explode_call_items(calls).filter(F.col("status") == "ok")
    return successful_items.selectExpr(
        "tokengroup", "token", "data AS original_value", "sent_at AS load_date"
    )


def find_unanswered_values(calls: DataFrame) -> DataFrame:
    """Return requested values that never received a successful response in any call."""
    data, token = F.col("data"), F.col("token")
    request_key = ["direction", "tokengroup", "request_value"]
    is_answered = (F.col("status") == "ok") & _by_direction(token, data).isNotNull()
    per_call = (
        explode_call_items(calls)
        .withColumn("request_value", _by_direction(data, token))
        .dropna(subset=request_key)
        .groupBy(*request_key, "call_id", "sent_at")
        .agg(F.count_if(is_answered).alias("answers"))
    )
    per_value = per_call.groupBy(*request_key).agg(
        F.count("*").alias("call_count"),
        F.max("sent_at").alias("last_sent_at"),
        F.sum("answers").alias("answers"),
    )
    return per_value.filter(F.col("answers") == 0).drop("answers")


def batch_outcomes(calls: DataFrame) -> DataFrame:
    """Return the outcome of each batch's last attempt and whether the batch was retried after an HTTP 401."""
    attempt_order = F.struct("attempt", "call_id")
    batches = (
        parse_calls(calls)
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("call_count"),
            F.max(
                F.struct(attempt_order.alias("order"), "http_status", "usable")
            ).alias("last"),
            F.min(F.when(_unauthorized(), attempt_order)).alias("first_refusal"),
        )
    )
    status = F.col("last.http_status")
    is_usable = F.col("last.usable")
    outcome = (
        F.when(is_usable & (F.col("call_count") == 1), "answered")
        .when(is_usable, "answered_on_retry")
        .when(status == 200, "bad_response")
        .when(status == 401, "unauthorized")
        .when(status.isNull(), "timeout")
        .otherwise("http_error")
    )
    return batches.select(
        "batch_id",
        "call_count",
        F.col("last.order.call_id").alias("last_call_id"),
        F.coalesce(F.col("first_refusal") < F.col("last.order"), F.lit(False)).alias(
            "refreshed"
        ),
        outcome.alias("outcome"),
    )


def daily_health(calls: DataFrame) -> DataFrame:
    """Aggregate calls, retries, failures and latency by day and direction; ``calls`` may be batch or streaming."""
    return calls.groupBy(
        F.col("sent_at").cast("date").alias("call_day"), "direction"
    ).agg(
        F.count("*").alias("call_count"),
        F.count_if(F.col("attempt") > 1).alias("retries"),
        F.count_if(_unauthorized()).alias("unauthorized"),
        (F.count("*") - F.count_if(_succeeded() | _unauthorized())).alias(
            "other_failures"
        ),
        F.avg("latency_ms").alias("mean_latency_ms"),
        F.max("latency_ms").alias("max_latency_ms"),
    )


def latency_quantiles(calls: DataFrame) -> DataFrame:
    """Estimate median and tail latency of successful calls by direction and month, using mergeable sketches."""
    successful_calls = calls.filter(_succeeded() & F.col("latency_ms").isNotNull())
    monthly_stats = successful_calls.groupBy(
        "direction", month_start(F.col("sent_at")).alias("call_month")
    ).agg(
        F.count("*").alias("call_count"),
        F.percentile_approx(
            "latency_ms", list(_QUANTILES.values()), _QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    quantile_columns = {
        name: F.get("quantiles", index) for index, name in enumerate(_QUANTILES)
    }
    return monthly_stats.withColumns(quantile_columns).drop("quantiles")


def _succeeded() -> Column:
    return F.col("http_status") == 200


def _unauthorized() -> Column:
    return F.col("http_status") == 401


def _by_direction(when_tokenizing: Column, when_detokenizing: Column) -> Column:
    return F.when(F.col("direction") == TOKENIZE.name, when_tokenizing).otherwise(
        when_detokenizing
    )
