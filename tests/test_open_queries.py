"""Test queries with no SQL equivalent using brute force, round trips or error bounds."""

import json
import math
import re
from collections import Counter, defaultdict

import pytest

from cloakroom.operators.tokenize import detokenize
from cloakroom.plans import (
    feeds,
    history,
    intake,
    ledger,
    reconciliation,
    service,
    vault,
)
from cloakroom.plans.common import SSN_RULE, TEST_KEY
from cloakroom.plans.common_sql import (
    CLEAN_SSN,
    DELIVERED_TOKENS,
    HISTORY_TOKENS,
    INTAKE_VALUES,
    TOKENS_BY_VALUE,
)
from cloakroom.plans.feeds_sql import FEED_ENCODINGS, FEED_ROWS
from cloakroom.providers import CipherProvider
from cloakroom.rules import Rule
from cloakroom.sources.tables import load_table
from tests.support import Tables, row_multiset


def test_format_preserving_tokens_decrypt_to_cleaned_values(spark, tables):
    tokenized_df = intake.tokenize_format_preserving(spark, tables.folder)
    rows = detokenize(
        tokenized_df,
        [Rule("ssn_token", "ssn", "digits")],
        CipherProvider(TEST_KEY, b"ssn"),
    ).collect()

    expected = []
    for record_id, value in tables.sql(
        f"SELECT record_id, {CLEAN_SSN} FROM party_intake"
    ):
        status = (
            "blank"
            if value is None
            else "ok" if re.fullmatch("[0-9]{9}", value) else "bad_format"
        )
        expected.append((record_id, status, value if status == "ok" else None))
    assert row_multiset(
        (row.record_id, row.status, row.ssn_token_detoken) for row in rows
    ) == row_multiset(expected)
    assert all(
        re.fullmatch("[0-9]{9}", row.ssn_token) for row in rows if row.status == "ok"
    )
    assert not any(
        row.ssn_token == row.ssn_token_detoken for row in rows if row.status == "ok"
    )


def test_key_rotation_preserves_plaintext_values(spark, tables):
    def decrypt(df, key):
        return detokenize(df, [SSN_RULE], CipherProvider(key, b"ssn")).select(
            "hist_id", "ssn_detoken"
        )

    original_df = load_table(spark, tables.folder, "ident_history")
    rotated_df = history.rotate_cipher_key(spark, tables.folder, new_key=bytes(16))
    assert row_multiset(decrypt(rotated_df, bytes(16))) == row_multiset(
        decrypt(original_df, TEST_KEY)
    )
    malformed_rows = tables.sql(
        "SELECT hist_id FROM ident_history WHERE NOT regexp_full_match(ssn, '[0-9]{9}')"
    )
    assert row_multiset(
        rotated_df.filter("lost = 1").select("hist_id")
    ) == row_multiset(malformed_rows)


def test_request_bodies_deduplicate_values_in_first_seen_order(spark, tables):
    batches = intake.encode_request_batches(spark, tables.folder).collect()
    expected = {}
    for group, template in (("ssn", "digits"), ("licence_no", "ascii20")):
        values = tables.sql(
            f"WITH {INTAKE_VALUES} SELECT data FROM intake_values "
            f"WHERE domain = '{group}' AND data IS NOT NULL GROUP BY data ORDER BY min(record_id)"
        )
        items = [
            {"data": data, "tokengroup": group, "tokentemplate": template}
            for (data,) in values
        ]
        expected |= {
            (group, start // 1000 + 1): items[start : start + 1000]
            for start in range(0, len(items), 1000)
        }
    assert {
        (batch.tokengroup, batch.batch_no): json.loads(batch.body) for batch in batches
    } == expected
    for batch in batches:
        values = [item["data"] for item in json.loads(batch.body)]
        assert (batch.item_count, batch.first_data, batch.last_data) == (
            len(values),
            values[0],
            values[-1],
        )


def test_service_load_estimate_is_within_error_bounds(spark, tables):
    exact = tables.sql(
        f"WITH {INTAKE_VALUES} SELECT domain, period, count(*), count(DISTINCT data) "
        "FROM (SELECT *, unnest(['all', coalesce(strftime(sent_at, '%Y-%m'), 'undated')]) AS period "
        "FROM intake_values WHERE data IS NOT NULL) GROUP BY ALL"
    )
    estimates = sorted(intake.estimate_service_load(spark, tables.folder).collect())
    for estimate, (domain, period, row_count, distinct_count) in zip(
        estimates, sorted(exact), strict=True
    ):
        assert estimate[:3] == (domain, period, row_count)
        assert estimate.distinct_estimate == pytest.approx(
            distinct_count, rel=0.05, abs=3
        )
        assert estimate.call_estimate == math.ceil(estimate.distinct_estimate / 1000)


def test_token_overlap_estimate_is_within_error_bounds(spark, tables):
    tokens_by_group = defaultdict(lambda: (set(), set()))
    for side, name in enumerate(("master_tokens", "token_vault")):
        for group, token in tables.sql(
            f"SELECT tokengroup, token FROM {name} WHERE tokengroup || token IS NOT NULL"
        ):
            tokens_by_group[group][side].add(token)
    estimates = reconciliation.estimate_token_overlap(spark, tables.folder).collect()
    assert sorted(estimate.tokengroup for estimate in estimates) == sorted(
        tokens_by_group
    )
    for group, *sizes, intersection_size in estimates:
        master_tokens, vault_tokens = tokens_by_group[group]
        union_size = len(master_tokens | vault_tokens)
        assert sizes == pytest.approx(
            [len(master_tokens), len(vault_tokens), union_size], rel=0.03, abs=3
        )
        assert intersection_size == pytest.approx(
            len(master_tokens & vault_tokens), abs=max(5, 0.05 * union_size)
        )
        assert 0 <= intersection_size <= min(sizes)


def test_delivered_token_screening_has_no_false_negatives(spark, tables):
    tokens = tables.sql(
        f"WITH {HISTORY_TOKENS} SELECT DISTINCT domain, token FROM history_tokens"
    )
    delivered = set(
        tables.sql(f"WITH {DELIVERED_TOKENS} SELECT * FROM delivered")
    ) & set(tokens)
    screened = ledger.screen_new_tokens(spark, tables.folder).collect()
    flagged = {row[:2] for row in screened if row.maybe_delivered}
    assert row_multiset(row[:2] for row in screened) == row_multiset(tokens)
    assert all(row.maybe_delivered is not None for row in screened)
    assert flagged >= delivered
    assert len(flagged - delivered) <= 0.02 * (len(tokens) - len(delivered)) + 5


def test_latency_quantiles_are_observed_values_within_rank_error(spark, tables):
    exact = tables.sql(
        "SELECT direction, date_trunc('month', sent_at)::DATE, list(latency_ms ORDER BY latency_ms) "
        "FROM service_calls WHERE http_status = 200 AND latency_ms IS NOT NULL GROUP BY ALL"
    )
    monthly_rows = sorted(
        service.service_latency_quantiles(spark, tables.folder).collect()
    )
    for row, (direction, month_start, latencies) in zip(
        monthly_rows, sorted(exact), strict=True
    ):
        count = len(latencies)
        assert row[:3] == (direction, month_start, count)
        for quantile, value in zip((0.5, 0.95, 0.99), row[3:]):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert value in latencies[min_rank - 1 : max_rank]


def test_party_clusters_match_brute_force_connected_components(spark, tables):
    clusters = {
        party: {party}
        for (party,) in tables.sql("SELECT DISTINCT party_id FROM ident_history")
    }
    parties_by_token_sql = "SELECT list(party_id) FROM history_tokens WHERE trim(token, ' ') <> '' GROUP BY domain, token"
    for (party_ids,) in tables.sql(f"WITH {HISTORY_TOKENS} {parties_by_token_sql}"):
        merged = set().union(*(clusters[party] for party in party_ids))
        clusters.update(dict.fromkeys(merged, merged))
    expected = [
        (party, min(cluster), len(cluster)) for party, cluster in clusters.items()
    ]
    assert row_multiset(
        history.link_parties_by_tokens(spark, tables.folder)
    ) == row_multiset(expected)


def test_issues_unique_tokens_only_for_values_missing_from_vault(spark, tables):
    rows = vault.issue_missing_tokens(spark, tables.folder).collect()
    expected = tables.sql(
        f"WITH {INTAKE_VALUES}, {TOKENS_BY_VALUE} SELECT DISTINCT domain, data, token "
        "FROM intake_values LEFT JOIN known USING (domain, data) WHERE data IS NOT NULL"
    )
    assert row_multiset(row[:3] for row in rows) == row_multiset(expected)
    assert all((row.known_token is None) == bool(row.new_token) for row in rows)
    issued_counts = Counter(
        (row.tokengroup, row.new_token) for row in rows if row.new_token
    )
    assert set(issued_counts.values()) == {1}
    assert not issued_counts.keys() & set(
        tables.sql("SELECT tokengroup, token FROM token_vault")
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_classifies_sensitive_columns_in_held_out_files(spark, data_root, scale):
    tables = Tables(data_root / scale)
    columns = tables.sql(
        f"WITH {FEED_ROWS} SELECT file_id, position, bool_or(regexp_matches(fields[position], '[A-Za-z0-9]')) "
        "FROM (SELECT *, unnest(generate_series(1, width)) AS position FROM feed_rows) "
        "WHERE file_id % 3 = 0 GROUP BY ALL"
    )
    predictions = {
        row[:2]: row
        for row in feeds.learn_sensitive_columns(spark, tables.folder).collect()
    }
    assert predictions.keys() == {column[:2] for column in columns}
    eval_rows = [
        predictions[file_id, position]
        for file_id, position, has_content in columns
        if has_content
    ]
    rules = tables.sql(
        "SELECT file_id, unnest(col_position), unnest(tokengroup) FROM feed_specs"
    )
    groups = {
        (file_id, position): group for file_id, position, group in reversed(rules)
    }
    labeled_predictions = [
        (row.predicted, groups.get(row[:2]) or "none") for row in eval_rows
    ]
    for is_sensitive, min_accuracy in ((True, 0.8), (False, 0.95)):
        correct = [
            predicted == label
            for predicted, label in labeled_predictions
            if (label != "none") == is_sensitive
        ]
        assert sum(correct) / len(correct) >= min_accuracy


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_detected_charsets_match_validity_counts(spark, data_root, scale):
    sample = Tables(data_root / scale)
    detections = {
        row.file_id: row
        for row in feeds.detect_feed_charset(spark, sample.folder).collect()
    }
    for file_id, _, _, non_ascii, invalid, encoding in sample.sql(FEED_ENCODINGS):
        mostly_valid = 0 < invalid < non_ascii / 2
        assert detections[file_id].charset == ("utf-8" if mostly_valid else encoding)
        assert 0 < detections[file_id].confidence <= 1
