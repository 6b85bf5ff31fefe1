"""Test token providers and the table jobs that use them. All identifiers, keys and credentials are synthetic."""

import hashlib
import hmac
import io
import json
import subprocess
import sys
from dataclasses import replace
from types import SimpleNamespace
from urllib.error import HTTPError

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext, cloudpickle
from pyspark.sql import functions as F

from cloakroom.jobs.tables import (
    RowCountMismatchError,
    detokenize_into,
    repair_untokenized,
    retokenize_into,
    tokenize_into,
    tokenize_mentions_into,
)
from cloakroom.operators.free_text import UntokenizedMentionsError
from cloakroom.operators.tokenize import detokenize, tokenize
from cloakroom.plans.common import LICENCE_RULE, SSN_RULE
from cloakroom.providers import (
    CipherProvider,
    DigestProvider,
    HttpsTokenService,
    RememberingProvider,
    ServiceError,
    ServiceProvider,
    StandInService,
    TokenProvider,
    VaultProvider,
    https,
)
from cloakroom.providers.client import ServiceClient
from cloakroom.rules import DETOKENIZE, TOKENIZE, Rule
from tests.support import (
    STAND_IN_PROVIDER,
    RecordingService,
    row_multiset,
    with_scan_counter,
    plan,
    table,
)

VAULT_SCHEMA = "tokengroup string, token string, original_value string"
EXPIRED_RESPONSE = (401, '{"message": "credential expired"}')
REQUEST_ITEMS = [{"data": "secret-1"}, {"data": "secret-2"}]
OK_RESPONSE = (200, '[{"status": "ok", "token": "a\x01"}, {"status": "error"}]')


class ScriptedService:
    def __init__(self, *replies):
        self.replies = list(replies)
        self.issued = 0
        self.presented = []

    def authorize(self):
        self.issued += 1
        return f"credential-{self.issued}"

    def call(self, direction, body, credential):
        self.presented.append(credential)
        return self.replies.pop(0)


def test_expired_credential_is_refreshed_once_and_reused():
    service = ScriptedService(EXPIRED_RESPONSE, OK_RESPONSE, OK_RESPONSE)
    client = ServiceClient(service, TOKENIZE, "expired")
    assert client.ask(REQUEST_ITEMS) == ["a\x01", None]
    assert client.ask([{"data": None}, *REQUEST_ITEMS]) == [None, "a\x01", None]
    assert client.ask([{"data": None}]) == [None]
    assert service.presented == ["credential-1", "credential-2", "credential-2"]


@pytest.mark.parametrize(
    "replies",
    [
        [EXPIRED_RESPONSE, EXPIRED_RESPONSE],
        [(401, '{"message": "caller not allowed"}')],
        [(503, "secret-1")],
        [(200, '[{"token": "secret-1"}]')],
        [(200, '[{"token": "secret-1"}, {"tok')],
        [(200, '{"a": "secret-1", "b": 2}')],
    ],
)
def test_non_retryable_failures_raise_without_leaking_values(replies):
    service = ScriptedService(*replies, OK_RESPONSE)
    with pytest.raises(ServiceError) as exc_info:
        ServiceClient(service, TOKENIZE, "expired").ask(REQUEST_ITEMS)
    assert service.replies == [OK_RESPONSE]
    assert "secret" not in str(exc_info.value) and exc_info.value.__context__ is None


def test_https_transport_sends_bearer_token(monkeypatch):
    requests = []
    responses = [
        (200, '{"access_token": "one"}'),
        EXPIRED_RESPONSE,
        (200, '{"access_token": "two"}'),
        OK_RESPONSE,
    ]

    def fake_urlopen(request, timeout):
        requests.append(request)
        status, body = responses.pop(0)
        response = io.BytesIO(body.encode())
        if status != 200:
            raise HTTPError(request.full_url, status, "refused", {}, response)
        response.status = status
        return response

    monkeypatch.setattr(https, "urlopen", fake_urlopen)
    urls = [f"https://tokens.invalid/{path}" for path in ("auth", "in", "out")]
    # The key and access tokens are dummy values.
    service = HttpsTokenService(*urls, {"Key": "hush"})
    assert ServiceClient(service, TOKENIZE, "expired").ask(REQUEST_ITEMS) == [
        "a\x01",
        None,
    ]
    assert [request.full_url for request in requests] == urls[:2] * 2
    assert requests[0].get_header("Key") == "hush" and "hush" not in repr(service)
    assert (
        requests[3].get_header("Authorization") == "Bearer two"
        and json.loads(requests[3].data) == REQUEST_ITEMS
    )
    with pytest.raises(ValueError, match="https"):
        HttpsTokenService("http://tokens.invalid", *urls[1:], {})


def test_pickled_client_runs_without_package_installed():
    client = ServiceClient(
        HttpsTokenService(*["https://tokens.invalid"] * 3, {}), TOKENIZE, "expired"
    )
    script = "import pickle, sys; sys.modules['cloakroom'] = None; pickle.load(sys.stdin.buffer).ask([{'data': None}])"
    subprocess.run(
        [sys.executable, "-c", script], input=cloudpickle.dumps(client), check=True
    )


def test_distinct_values_are_sent_once_in_batches_of_at_most_1000(spark, tmp_path):
    service = RecordingService(tmp_path / "calls")
    variants = F.array(
        F.col("id").cast("string"),
        F.concat(F.lit(" "), "id", F.lit(".0")),
        F.lit(" "),
        F.lit(None),
    )
    df = spark.range(2001).select(F.explode(variants).alias("ssn"))
    run = tokenize_into(
        df, [SSN_RULE], ServiceProvider(service, callers=1), tmp_path / "out"
    )
    assert run.table.count() == 8004 and run.coverage == {"ssn": (4002, 4002)}
    assert sorted(map(len, service.calls())) == [1, 1000, 1000]
    assert service.asked("data") == sorted(map(str, range(2001)))
    assert set(service.asked("tokentemplate")) == {"digits"}


@settings(max_examples=5, deadline=None)
@given(st.lists(st.none() | st.text(), min_size=10), st.integers(1, 5))
def test_detokenize_restores_cleaned_values_for_any_partitioning(
    spark, values, num_partitions
):
    df = table(spark, "id int, licence_no string", enumerate(values)).repartition(
        num_partitions
    )
    restored_df = detokenize(
        tokenize(df, [LICENCE_RULE], STAND_IN_PROVIDER),
        [LICENCE_RULE],
        STAND_IN_PROVIDER,
    ).drop("licence_no")
    cleaned = [
        value.strip()[:20].ljust(20) if value and value.strip() else None
        for value in values
    ]
    assert row_multiset(restored_df) == row_multiset(enumerate(cleaned))


def test_tokenizes_table_with_many_rules(spark, tmp_path):
    rules = [Rule(f"c{i}", "ssn", "digits", "int") for i in range(12)]
    df = spark.range(1, 3).select(*[F.col("id").alias(rule.column) for rule in rules])
    run = tokenize_into(
        df, rules, STAND_IN_PROVIDER, tmp_path / "out", misses_as="misses"
    )
    assert row_multiset(run.table) == row_multiset(
        [("3",) * 12 + (0,), ("9",) * 12 + (0,)]
    )


def test_failed_task_is_retried_with_correct_counts(spark, tmp_path):
    class FlakyService(StandInService):
        def call(self, direction, body, credential):
            status, response = super().call(direction, body, credential)
            return (
                (503, "")
                if status != 200 and TaskContext.get().attemptNumber() == 0
                else (status, response)
            )

    df = spark.range(100).selectExpr("id", "id AS ssn")
    provider = ServiceProvider(
        FlakyService(calls_per_credential=2), batch_items=10, callers=2
    )
    run = tokenize_into(df, [SSN_RULE], provider, tmp_path / "out")
    assert row_multiset(run.table) == row_multiset(
        tokenize(df, [SSN_RULE], STAND_IN_PROVIDER)
    ) and run.coverage == {"ssn": (100, 100)}


@pytest.mark.parametrize("rules", [[], [LICENCE_RULE], [SSN_RULE, SSN_RULE]])
def test_rejects_invalid_rules(spark, rules):
    with pytest.raises(ValueError):
        tokenize(table(spark, "ssn string", []), rules, STAND_IN_PROVIDER)


def test_provider_fan_out_fails_without_publishing(spark, tmp_path):
    class FanOutProvider(TokenProvider):
        def resolve(self, requests, direction):
            return requests.withColumn("token", F.explode(F.lit(["a", "b"])))

    with pytest.raises(RowCountMismatchError):
        tokenize_into(
            table(spark, "ssn string", [("1",)]),
            [SSN_RULE],
            FanOutProvider(),
            tmp_path / "out",
        )
    assert list(tmp_path.iterdir()) == []


def test_rejected_token_lowers_coverage_without_misaligning_results(spark, tmp_path):
    df = table(spark, "ssn string", [("193",), ("",), ("1\t",), (None,), ("805 ",)])
    run = detokenize_into(
        df,
        [SSN_RULE],
        ServiceProvider(StandInService(strict=True), callers=1),
        tmp_path / "out",
    )
    assert dict(run.table.collect()) == {
        "193": "123",
        "": None,
        "1\t": None,
        None: None,
        "805 ": " 456",
    }
    assert run.coverage == {"ssn": (4, 2)}


def test_cached_vault_is_reused_and_unpersisted(spark):
    provider = VaultProvider(table(spark, VAULT_SCHEMA, [("ssn", "t", "1")]))
    df = table(spark, "ssn string", [("1",)])
    with provider.cached(TOKENIZE):
        assert "InMemoryTableScan" in plan(tokenize(df, [SSN_RULE], provider))
    assert "InMemoryTableScan" not in plan(tokenize(df, [SSN_RULE], provider))


def test_retokenize_does_not_store_plaintext(spark, tmp_path):
    old_provider = VaultProvider(
        table(
            spark, VAULT_SCHEMA, [("people", "old", "12-3"), ("people", "blank", " ")]
        )
    )
    df = table(
        spark,
        "id int, holder string",
        [(1, "old"), (2, "blank"), (3, "unknown"), (4, None)],
    )
    run = retokenize_into(
        df,
        [Rule("holder", "people", "digits", "int")],
        old_provider,
        STAND_IN_PROVIDER,
        tmp_path / "out",
    )
    assert row_multiset(run.table) == row_multiset(
        [(1, "028", 0), (2, None, 1), (3, None, 1), (4, None, 0)]
    )
    token_map_df = spark.read.parquet(str(tmp_path / "out/token_map")).drop("domain")
    assert dict(token_map_df.collect()) == {
        "old": "028",
        "blank": None,
        "unknown": None,
    }
    assert row_multiset(
        spark.read.parquet(str(tmp_path / "out/unmoved"))
    ) == row_multiset([("holder", "blank"), ("holder", "unknown")])


def test_repair_untokenized_is_idempotent(spark, tmp_path):
    vault_df = table(
        spark,
        VAULT_SCHEMA,
        [("ssn", "t2", "123"), ("ssn", "t1", "123"), ("ssn", "t3", "t1")],
    )
    df = table(
        spark, "id int, ssn string", [(1, " 1-23"), (2, "t1"), (3, "456"), (4, None)]
    )
    assert repair_untokenized(
        df, [SSN_RULE], vault_df, tmp_path / "once"
    ).collect() == [(1, "ssn", "t1")]
    repaired_df = spark.read.parquet(str(tmp_path / "once"), recursiveFileLookup=True)
    assert row_multiset(repaired_df) == row_multiset(
        [(1, "t1"), (2, "t1"), (3, "456"), (4, None)]
    )
    assert repair_untokenized(
        repaired_df, [SSN_RULE], vault_df, tmp_path / "twice"
    ).isEmpty()


# NIST's radix-10 test vectors for FF1; all use the plaintext 0123456789.
NIST_KEY = bytes.fromhex(
    "2B7E151628AED2A6ABF7158809CF4F3CEF4359D8D580AA4F7F036D6F04FC6A94"
)
NIST_SAMPLES = [
    (16, b"", "2433477484"),
    (16, b"9876543210", "6124200773"),
    (32, b"9876543210", "1001623463"),
]


@pytest.mark.parametrize(("key_bytes", "tweak", "expected"), NIST_SAMPLES)
def test_cipher_matches_nist_test_vectors(spark, key_bytes, tweak, expected):
    provider = CipherProvider(NIST_KEY[:key_bytes], tweak, length=10)
    assert (
        tokenize(table(spark, "ssn string", [("0123456789",)]), [SSN_RULE], provider)
        .first()
        .ssn
        == expected
    )


@pytest.mark.parametrize("length", [6, 9, 11, 18])
def test_cipher_matches_reference_implementation_and_round_trips(spark, length):
    key = bytes(range(24))
    tweak = b"a tweak longer than one block"
    aes = spark._jvm.javax.crypto.Cipher.getInstance("AES/CBC/NoPadding")
    specs = spark._jvm.javax.crypto.spec
    aes.init(1, specs.SecretKeySpec(key, "AES"), specs.IvParameterSpec(bytes(16)))

    def encrypt(digits):
        a, b = digits[: length // 2], digits[length // 2 :]
        size = next(size for size in range(1, 9) if 256**size >= 10 ** len(b))
        header = bytes(
            [1, 2, 1, 0, 0, 10, 10, len(a), 0, 0, 0, length, 0, 0, 0, len(tweak)]
        )
        for round_no in range(10):
            round_input = (
                tweak
                + bytes(-(len(tweak) + size + 1) % 16)
                + bytes([round_no])
                + int(b).to_bytes(size)
            )
            round_output = int.from_bytes(aes.doFinal(header + round_input)[-16:-8])
            a, b = b, str((int(a) + round_output) % 10 ** len(a)).zfill(len(a))
        return a + b

    values = ["0" * length, "9" * length, ("1234567" * 3)[:length]]
    provider = CipherProvider(key, tweak, length)
    df = table(
        spark,
        "ssn string",
        [(value,) for value in [*values, "1" * (length + 1), "x" * length]],
    )
    restored_df = detokenize(tokenize(df, [SSN_RULE], provider), [SSN_RULE], provider)
    assert row_multiset(restored_df) == row_multiset(
        [(encrypt(value), value) for value in values] + [(None, None)] * 2
    )


def test_keyed_providers_do_not_shuffle_or_leak_key_in_plan(spark):
    key = bytes(range(100, 116))
    for provider in (CipherProvider(key), DigestProvider(key)):
        plan_text = plan(tokenize(spark.range(9).toDF("ssn"), [SSN_RULE], provider))
        assert "hashpartitioning" not in plan_text and "MapInArrow" not in plan_text
        assert (
            key.hex() not in plan_text.lower()
            and key.decode() not in plan_text + repr(provider)
        )


@pytest.mark.parametrize("key", [b"short", b"long" * 20])
def test_digest_tokens_are_hmacs(spark, key):
    tokenized_df = tokenize(
        table(spark, "ssn string", [("\xe9",), (None,)]),
        [SSN_RULE],
        DigestProvider(key),
    )
    assert row_multiset(tokenized_df) == row_multiset(
        [
            (hmac.new(key, "ssn\0\xe9".encode(), hashlib.sha256).hexdigest()[:32],),
            (None,),
        ]
    )


def test_many_rules_with_dotted_column_names_scan_input_twice(spark, crowded, tmp_path):
    columns = [f"id.{i}" for i in range(12)]
    df, rows_read = with_scan_counter(
        spark.range(60).selectExpr(
            "id AS `a.b`", *[f"string(id % 2) AS `{name}`" for name in columns]
        )
    )
    run = tokenize_into(
        df,
        [replace(SSN_RULE, column=name) for name in columns],
        STAND_IN_PROVIDER,
        tmp_path / "out",
    )
    assert rows_read.value == 2 * 60
    assert row_multiset(run.table) == row_multiset(
        (i, *["73"[i % 2]] * 12) for i in range(60)
    )
    assert tokenize(df, [replace(SSN_RULE, column="id.0")], STAND_IN_PROVIDER).filter(
        "`a.b` = 1"
    ).first()[:3] == (1, "3", "1")


def test_cached_tokens_are_not_requested_again(spark, tmp_path):
    service = RecordingService(tmp_path / "calls")
    provider = RememberingProvider(ServiceProvider(service), tmp_path / "answers")
    for attempt, values in enumerate(["12", "12", "123"]):
        run = tokenize_into(
            table(spark, "ssn string", zip(values)),
            [SSN_RULE],
            provider,
            tmp_path / f"out-{attempt}",
        )
    assert service.asked("data") == ["1", "2", "3"]
    assert sorted(run.table.collect()) == [("1",), ("3",), ("9",)]


@pytest.mark.parametrize(
    ("status", "answer"),
    [("failed", None), (None, None), ("ok", None), ("Succeed", "N/A")],
)
def test_client_returns_value_only_for_configured_success_status(status, answer):
    service = SimpleNamespace(
        authorize=str,
        call=lambda *_: (200, json.dumps([{"status": status, "data": "N/A"}])),
    )
    assert ServiceClient(service, DETOKENIZE, "expired", ok_status="Succeed").ask(
        [{"token": "t"}]
    ) == [answer]


def test_tokenizes_ssn_mentions_in_free_text(spark, tmp_path):
    rule = replace(SSN_RULE, column="note")
    non_matching_text = "1900123456 90-012-3456 ９００１２３４５６"
    notes_df = table(
        spark,
        "note string",
        zip(
            ["900123456\nid:900-12-3456.", "000000001"] * 2
            + [non_matching_text, "", None]
        ),
    )
    expected = [("805193774\nid:805193774.", 2), ("377777777", 1)] * 2 + [
        (non_matching_text, 0),
        ("", 0),
        (None, 0),
    ]
    assert row_multiset(
        tokenize_mentions_into(notes_df, rule, STAND_IN_PROVIDER, tmp_path / "out")
    ) == row_multiset(expected)

    vault_df = table(
        spark,
        "tokengroup string, token string, original_value string",
        [("ssn", "t", "000000001")],
    )
    with pytest.raises(
        UntokenizedMentionsError, match="^1 values mentioned in note got no token$"
    ):
        tokenize_mentions_into(
            notes_df, rule, VaultProvider(vault_df), tmp_path / "refused"
        )
    assert not (tmp_path / "refused").exists()
