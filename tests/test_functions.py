"""Test column expressions against hand-computed results. URLs and their credentials are fictitious."""

import hashlib
import re
import unicodedata
from datetime import date

import pytest
from pyspark.sql import functions as F

from feedtrace.functions import dates, json, text, urls, urns
from feedtrace.operators.articles import with_surrogate_key
from feedtrace.operators.identity import split_urns, with_urns
from feedtrace.runtime import create_literal_df
from feedtrace.sources.tables import read_table
from tests.support import collect_dicts, collect_tuples


@pytest.fixture
def assert_maps(spark):
    def check(column_fn, cases):
        df = create_literal_df(
            spark, [{"given": value} for value in cases], "given string"
        )
        results = collect_dicts(
            df.select("given", column_fn(F.col("given")).alias("result"))
        )
        assert {row["given"]: row["result"] for row in results} == cases

    return check


def test_surrogate_key(spark):
    df = create_literal_df(
        spark,
        [{"a": "https://news.example/item?id=1", "b": 1}, {"b": 2}],
        "a string, b int",
    )
    assert collect_tuples(with_surrogate_key(df, ["a"]), "b", "uid") == [
        (1, "662bfba0589c6cdee44b9a52356b93ee"),
        (2, "f14cc5cdce0420f4a5a6b6d9d7b85f39"),
    ]
    composite_key_df = with_surrogate_key(
        df.filter("b = 2"), ["a", "b"], "key", null_text="it's \\null"
    )
    assert collect_tuples(composite_key_df, "key") == [
        (hashlib.md5(b"it's \\null-2").hexdigest(),)
    ]


def test_slug(assert_maps):
    cases = {
        "Default Workspace": "default-workspace",
        " Équipe_Süd (2)! ": "equipe-sud-2",
        "Ком": "",
    }
    assert_maps(text.slug, cases | {"Straße": "stra-e", "a-b": "a-b", None: None})


def test_slug_matches_nfd_normalization(assert_maps):
    def slugify(name):
        unaccented = "".join(
            c
            for c in unicodedata.normalize("NFD", name)
            if not unicodedata.category(c).startswith("M")
        )
        return re.sub("[^a-z0-9]+", "-", unaccented.lower()).strip("-")

    unicode_ranges = (
        range(0x20, 0x700),
        range(0x1E00, 0x2200),
        range(0xFB00, 0xFB50),
        range(0x1D400, 0x1D440),
    )
    names = [
        f"a{chr(code_point)}z"
        for code_points in unicode_ranges
        for code_point in code_points
    ]
    assert_maps(text.slug, {name: slugify(name) for name in names})


def test_patterns_match_prefix_case_insensitively(assert_maps):
    cases = {
        "news": True,
        "NEWSletter": True,
        "b1": True,
        "tmp_news": False,
        "xb1": False,
    }
    assert_maps(lambda name: text.matches_any_prefix(name, ["news", r"a|b\d"]), cases)
    assert_maps(lambda name: text.matches_any_prefix(name, []), {"news": False})


def test_is_json_object_requires_single_well_formed_object(assert_maps):
    valid_inputs = [
        "{}",
        ' {"a": [1, {"b": null}]}\n',
        '{"a": 1, "a": 2}',
        '{"$end": true}',
        '{"$end": "x"}',
    ]
    invalid_inputs = [
        None,
        "",
        "null",
        "1",
        '""',
        "[]",
        "[{}]",
        "{",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
    ]
    assert_maps(
        json.is_json_object,
        dict.fromkeys(valid_inputs, True) | dict.fromkeys(invalid_inputs, False),
    )


def test_json_fields_are_not_coerced(assert_maps):
    cases = {
        '{"a": "1"}': "1",
        '{"a": ""}': "",
        '{"a": 1}': None,
        '{"a": ["x"]}': None,
        '{"A": "x"}': None,
        '{"a": "x"': None,
    }
    assert_maps(
        lambda document: json.as_text(json.try_parse_fields(document, "a")["a"]), cases
    )
    cases = {
        '{"a": ["x", 1, null]}': ["x", None, None],
        '{"a": "[\\"x\\"]"}': None,
        '{"a": {}}': None,
    }
    assert_maps(
        lambda document: json.as_string_array(json.parse_fields(document, "a")["a"]),
        cases,
    )


def test_parse_feed_time(assert_maps):
    valid_cases = {
        "Tue, 03 Mar 2026 10:15:00 +0530": "2026-03-03T04:45:00",
        "Fri, 03 Mar 2026 10:15:00 GMT": "2026-03-03T10:15:00",
        "Thu, 29 Feb 2024 23:59:59 -0030": "2024-03-01T00:29:59",
        "2026-03-03T10:15:00Z": "2026-03-03T10:15:00",
        "2026-03-03T10:15:00+23:00": "2026-03-02T11:15:00",
    }
    invalid_inputs = [
        None,
        "",
        "Sun, 29 Feb 2026 10:15:00 GMT",
        "Xyz, 03 Mar 2026 10:15:00 GMT",
        "2026-03-03T10:15:60Z",
    ]
    invalid_inputs += [
        "2026-03-03T24:00:00Z",
        "2026-03-03T10:15:00+0530",
        " 2026-03-03T10:15:00Z",
        "2026-03-03T10:15:00.5Z",
    ]
    cases = {
        value: dates.utc(expected) for value, expected in valid_cases.items()
    } | dict.fromkeys(invalid_inputs)
    assert_maps(dates.parse_feed_time, cases)


def test_day_and_week_truncation_use_utc(assert_maps):
    sunday = "2026-03-08T23:59:59.999999Z"
    monday = "2026-03-09T00:00:00Z"
    before_epoch = "1969-12-31T23:59:59.5Z"
    days = {
        sunday: date(2026, 3, 8),
        monday: date(2026, 3, 9),
        before_epoch: date(1969, 12, 31),
    }
    weeks = {
        sunday: date(2026, 3, 2),
        monday: date(2026, 3, 9),
        before_epoch: date(1969, 12, 29),
    }
    assert_maps(lambda ts: dates.utc_day(ts.cast("timestamp")), days)
    assert_maps(lambda ts: dates.utc_week_start(ts.cast("timestamp")), weeks)


def test_connection_url_keeps_port_and_strips_path_and_credentials(assert_maps):
    cases = {
        "http://localhost:8000/api/public/v1/": "http://localhost:8000/workspaces/w/connections/c",
        "https://user:p@ss@Host.example?to=a@b": "https://Host.example/workspaces/w/connections/c",
    }
    assert_maps(
        lambda server_url: urls.connection_url(
            urls.extract_origin(server_url), F.lit("w"), F.lit("c")
        ),
        cases,
    )


def test_urn_is_null_when_any_field_is_null(assert_maps):
    cases = {"t": "urn:li:dataJob:(urn:li:dataFlow:(airflow,d,dev),t)", None: None}
    assert_maps(
        lambda task_id: urns.job_urn(urns.dag_urn(F.lit("d"), "dev"), task_id), cases
    )
    assert_maps(
        urns.dataset_urn,
        {
            "p.d.t": "urn:li:dataset:(urn:li:dataPlatform:bigquery,p.d.t,PROD)",
            None: None,
        },
    )


def test_urn_split_and_build_round_trip(spark, data_dir):
    rebuilt = collect_dicts(
        with_urns(
            split_urns(read_table(spark, data_dir, "change_log").select("urn")),
            "rebuilt",
        )
    )
    assert {row["kind"] for row in rebuilt} == {"flow", "job", "dataset", None}
    assert all(
        row["rebuilt"] == (row["urn"] if row["is_valid"] else None) for row in rebuilt
    )
