"""Test feed parsing and downstream jobs against Python's XML parser. Malformed documents are synthetic."""

import hashlib
from collections import Counter, defaultdict
from pathlib import Path
from xml.etree import ElementTree

import pytest

from feedtrace.conventions import ARTICLE_TABLES, NULL_KEY_TEXT
from feedtrace.jobs.feed_sync import sync_feeds
from feedtrace.plans import articles, feeds
from feedtrace.sources import store
from feedtrace.sources.raw import RawDataset
from feedtrace.sources.rss import parse_documents, read_feed_files
from tests.support import (
    Stopped,
    assert_same_rows,
    timestamp_at,
    collect_dicts,
    read_rows,
    make_rss,
    settings,
    stop_at_write,
    table,
    collect_tuples,
)

ITEM_FIELDS = ("guid", "title", "author", "link", "published")


def parse_items(xml):
    """Return the items in an RSS document, or None if it is malformed or not RSS."""
    try:
        root = ElementTree.fromstring(xml or "")
    except ElementTree.ParseError:
        return None

    def extract_text(element):
        return "".join(element.itertext()).strip(" \t\r\n")

    def get_child_text(item, tag):
        return next(map(extract_text, item.findall(tag)), None) or None

    def parse_item(item):
        fields = {
            name: get_child_text(item, name)
            for name in ("guid", "title", "link", "description")
        }
        categories = map(extract_text, item.findall("category"))
        return fields | {
            "author": get_child_text(item, "author")
            or get_child_text(item, "{*}creator"),
            "published": get_child_text(item, "pubDate"),
            "categories": ",".join(filter(None, categories)),
        }

    return (
        [parse_item(item) for item in root.findall("channel/item")]
        if root.tag == "rss"
        else None
    )


def read_documents(data_dir):
    documents = sorted(
        read_rows(data_dir, "feed_docs"),
        key=lambda row: (row["fetched_at"], row["fetch_id"]),
    )
    return [
        row
        | {
            "items": parse_items(row["xml"]),
            "table_name": row["feed_name"].rpartition("-")[2] + "_items",
        }
        for row in documents
    ]


def flatten_items(documents):
    return [
        row | item | {"item_no": item_no}
        for row in documents
        for item_no, item in enumerate(row["items"] or [], 1)
    ]


def read_article_items(data_dir):
    return [
        item
        for item in flatten_items(read_documents(data_dir))
        if item["table_name"] in ARTICLE_TABLES
    ]


def pick(rows, *columns):
    return [tuple(row[column] for column in columns) for row in rows]


def article(item):
    uid = hashlib.md5(
        (NULL_KEY_TEXT if item["guid"] is None else item["guid"]).encode()
    ).hexdigest()
    return (
        uid,
        item["title"],
        item["author"],
        item["guid"],
        item["link"],
        item["published"],
    )


def make_fetch(fetch_id, xml, feed="site-rss-newest", hour=0):
    return dict(
        fetch_id=fetch_id,
        feed_name=feed,
        feed_url="u",
        fetched_at=timestamp_at(hours=hour),
        xml=xml,
    )


@pytest.mark.parametrize("plan", [feeds.feed_sync_append, feeds.rss_items])
def test_reads_all_items(spark, data_dir, plan):
    result_df = plan(spark, data_dir)
    assert_same_rows(
        collect_dicts(result_df),
        pick(flatten_items(read_documents(data_dir)), *result_df.columns),
    )


def test_overwrite_keeps_latest_readable_document_per_feed(spark, data_dir):
    latest_by_feed = {
        row["feed_name"]: row
        for row in read_documents(data_dir)
        if row["items"] is not None
    }
    result_df = feeds.feed_sync_overwrite(spark, data_dir)
    assert_same_rows(
        collect_dicts(result_df),
        pick(flatten_items(latest_by_feed.values()), *result_df.columns),
    )


def test_lists_unreadable_documents(spark, data_dir):
    expected = [
        (row["fetch_id"],) for row in read_documents(data_dir) if row["items"] is None
    ]
    assert collect_tuples(
        feeds.unreadable_documents(spark, data_dir), "fetch_id"
    ) == sorted(expected)


def test_feed_health(spark, data_dir):
    documents_by_feed = defaultdict(list)
    for row in read_documents(data_dir):
        documents_by_feed[row["feed_name"]].append(row)
    expected = []
    for feed, rows in documents_by_feed.items():
        failure_times = [row["fetched_at"] for row in rows if row["items"] is None]
        last_success_at = max(
            (row["fetched_at"] for row in rows if row["items"] is not None),
            default=None,
        )
        guids = [item["guid"] for item in flatten_items(rows)]
        failures_since_success = sum(
            last_success_at is None or failed_at > last_success_at
            for failed_at in failure_times
        )
        expected.append(
            (
                feed,
                len(rows),
                len(failure_times),
                len(guids),
                len(set(guids) - {None}),
                last_success_at,
                failures_since_success,
            )
        )
    assert_same_rows(collect_dicts(feeds.feed_health(spark, data_dir)), expected)


def test_article_stream_keeps_latest_record_per_guid(spark, data_dir):
    items_by_guid = defaultdict(list)
    for item in read_article_items(data_dir):
        items_by_guid[item["guid"]].append(item)
    expected = [
        (
            *article(items[-1]),
            items[0]["fetched_at"],
            items[-1]["fetched_at"],
            ("frontpage_items",) in pick(items, "table_name"),
        )
        for guid, items in items_by_guid.items()
        if guid is not None
    ]
    assert_same_rows(
        collect_dicts(feeds.feed_articles_stream(spark, data_dir)), expected
    )


def test_end_to_end_run_returns_distinct_articles(spark, data_dir):
    rows = set(map(article, read_article_items(data_dir)))
    assert max(Counter(row[0] for row in rows).values()) > 1
    assert_same_rows(
        collect_dicts(feeds.feeds_to_articles_run(spark, data_dir)),
        [(*row, False) for row in rows],
    )


def test_article_upsert(spark, data_dir):
    raw_items = sorted(
        read_rows(data_dir, "raw_items"),
        key=lambda row: (row["extracted_at"], row["raw_id"]),
    )
    existing = {
        row["guid"]: row for row in raw_items if row["table_name"] in ARTICLE_TABLES
    }
    incoming = {item["guid"]: item for item in read_article_items(data_dir)}
    expected = []
    for guid in (existing.keys() | incoming.keys()) - {None}:
        old, new = existing.get(guid), incoming.get(guid)
        if old is None:
            expected.append((*article(new), "inserted"))
        elif new is None or new["fetched_at"] <= old["extracted_at"]:
            expected.append((*article(old), "kept"))
        else:
            expected.append(
                (
                    *article(new),
                    "unchanged" if article(new) == article(old) else "updated",
                )
            )
    assert_same_rows(collect_dicts(articles.article_upsert(spark, data_dir)), expected)


def test_reports_parse_failure_reasons(spark):
    valid_xml = make_rss("g")
    entity_bomb = "".join(
        f'<!ENTITY e{level + 1} "{f"&e{level};" * 10}">' for level in range(9)
    )
    cases = [
        (None, "empty"),
        ("", "empty"),
        (valid_xml[:-2], "malformed"),
        (valid_xml + valid_xml, "malformed"),
        (valid_xml + "</frame>", "malformed"),
        (' <?xml version="1.0"?>' + valid_xml, "malformed"),
        ('<!DOCTYPE rss [<!ENTITY e "expanded">]>' + make_rss("&e;"), None),
        ('<!DOCTYPE rss [<!ENTITY e "expanded">]>' + make_rss("&other;"), "malformed"),
        (
            '<!DOCTYPE rss [<!ENTITY e SYSTEM "file:///made/up">]>' + make_rss("&e;"),
            "unsafe_entity",
        ),
        ('<!DOCTYPE rss [<!ENTITY e SYSTEM "file:///made/up">]>' + valid_xml, None),
        ('<!DOCTYPE rss [<!ENTITY e "x&e;">]>' + make_rss("&e;"), "unsafe_entity"),
        (
            f'<!DOCTYPE rss [<!ENTITY e0 "{"ha" * 500}">{entity_bomb}]>'
            + make_rss("&e9;"),
            "unsafe_entity",
        ),
        (make_rss("<b>unclosed"), "malformed"),
        (make_rss("<1>digit</1>"), "malformed"),
        (valid_xml.replace("</title>", "</Title>"), "malformed"),
        ("Service unavailable", "malformed"),
        ("<html><body>Busy</body></html>", "not_rss"),
        (f"<feed>{valid_xml}</feed>", "not_rss"),
        (valid_xml.replace("rss", "RSS"), "not_rss"),
        (
            '﻿<?xml version="1.0"?><?style a?><!DOCTYPE rss SYSTEM "x.dtd"><!-- a -->'
            + valid_xml
            + "<!-- b -->\n",
            None,
        ),
        ("<rss/>", None),
    ]
    parsed_df = parse_documents(
        table(
            spark,
            "feed_docs",
            [make_fetch(fetch_id, xml) for fetch_id, (xml, _) in enumerate(cases)],
        )
    )
    assert collect_tuples(parsed_df, "fetch_id", "reason") == [
        (fetch_id, reason) for fetch_id, (_, reason) in enumerate(cases)
    ]


@pytest.mark.parametrize("case_sensitive", ["false", "true"])
def test_tags_are_case_sensitive_and_text_is_fully_decoded(spark, case_sensitive):
    doctype = """<!DOCTYPE rss [<!-- <!ENTITY a "no"> ] --><!ENTITY a "first"><!ENTITY a "second">
        <!ENTITY b '&a; &amp; "&#38;#60;]>'><!ENTITY t "<title>whole</title>">]>"""
    cases = {
        "<item><Title>wrong</Title><title>right</title></item>": ["right"],
        "<Item><title>wrong</title></Item><item><TITLE>wrong</TITLE></item>": [None],
        "<item><title>a <b k='>'>b<br/><title>&lt;i&gt;</title></b> c</title></item>": [
            "a b<i> c"
        ],
        "<item><title><b>a</b> <i>b</i></title><link>l</link></item><item><title><b/></title></item>": [
            "a b",
            None,
        ],
        "<item><title>a<!-- <b> --><![CDATA[<Title>&a;</b>]]><?p <q>?>z</title></item>": [
            "a<Title>&a;</b>z"
        ],
        '<item><title k="&b;">&b;</title></item><item>&t;</item>': [
            'first & "<]>',
            "whole",
        ],
    }
    xml_documents = [
        f"{doctype}<rss><channel>{items}</channel></rss>" for items in cases
    ]
    with settings(spark, {"spark.sql.caseSensitive": case_sensitive}):
        parsed = collect_dicts(
            parse_documents(
                table(
                    spark,
                    "feed_docs",
                    [make_fetch(*row) for row in enumerate(xml_documents)],
                )
            )
        )
    assert [[item["title"] for item in row["items"]] for row in parsed] == list(
        cases.values()
    )
    assert [
        [item["title"] for item in parse_items(xml)] for xml in xml_documents
    ] == list(cases.values())


def test_parses_large_feed_without_truncation(spark):
    guids = [f"g{i}" for i in range(20_000)]
    (row,) = collect_dicts(
        parse_documents(table(spark, "feed_docs", [make_fetch(1, make_rss(*guids))]))
    )
    assert [item["guid"] for item in row["items"]] == guids


def test_append_loads_each_fetch_once(spark, folder):
    first_batch = [
        make_fetch(1, make_rss("a", "a")),
        make_fetch(2, "<rss>"),
        make_fetch(3, make_rss("b"), "jobs"),
    ]
    sync_feeds(table(spark, "feed_docs", first_batch), folder)
    result = sync_feeds(
        table(spark, "feed_docs", [*first_batch, make_fetch(4, make_rss("a"))]),
        folder,
        dataset="appended_raw",
    )

    assert result.report == {"documents": 1, "unreadable": 0, "items": 1}
    assert collect_tuples(result.rows, "fetch_id", "item_no") == [
        (1, 1),
        (1, 2),
        (3, 1),
        (4, 1),
    ]
    raw_dataset = RawDataset(spark, folder)
    assert collect_tuples(raw_dataset.read("jobs_items"), "guid") == [("b",)]
    assert collect_tuples(
        raw_dataset.quarantine.read(), "fetch_id", "xml", "reason"
    ) == [(2, "<rss>", "malformed")]
    assert collect_tuples(spark.table("appended_raw.newest_items"), "fetch_id") == [
        (1,),
        (1,),
        (4,),
    ]
    assert (
        spark.table("appended_raw.frontpage_items").dtypes
        == spark.table("appended_raw.newest_items").dtypes
    )


@pytest.mark.parametrize("stopped_table", ["tables", "quarantine"])
def test_append_resumes_after_interrupted_write(spark, folder, stopped_table):
    documents_df = table(
        spark, "feed_docs", [make_fetch(1, make_rss("a")), make_fetch(2, None)]
    )
    with stop_at_write(stopped_table), pytest.raises(Stopped):
        sync_feeds(documents_df, folder)
    assert collect_tuples(sync_feeds(documents_df, folder).rows, "fetch_id") == [(1,)]
    assert collect_tuples(RawDataset(spark, folder).quarantine.read(), "fetch_id") == [
        (2,)
    ]


def test_overwrite_keeps_latest_fetch_per_feed_regardless_of_arrival_order(
    spark, folder
):
    def sync(*documents):
        return collect_tuples(
            sync_feeds(table(spark, "feed_docs", documents), folder, "overwrite").rows,
            "feed_name",
            "guid",
        )

    assert sync(
        make_fetch(1, make_rss("a"), "x-newest", 1),
        make_fetch(2, make_rss("b"), "y-newest", 1),
    ) == [
        ("x-newest", "a"),
        ("y-newest", "b"),
    ]
    assert sync(
        make_fetch(3, make_rss("c"), "x-newest", 2), make_fetch(4, "", "y-newest", 2)
    ) == [
        ("x-newest", "c"),
        ("y-newest", "b"),
    ]
    with stop_at_write("tables"), pytest.raises(Stopped):
        sync(make_fetch(5, make_rss(), "x-newest", 9))
    assert RawDataset(spark, folder).read().count() == 2
    assert sync(make_fetch(5, make_rss(), "x-newest", 9)) == [("y-newest", "b")]
    assert sync(make_fetch(6, make_rss("late"), "x-newest", 5)) == [("y-newest", "b")]


def test_overwrite_after_append_preserves_other_feeds(spark, folder):
    append_batch = [
        make_fetch(1, make_rss("a"), "x-newest", 1),
        make_fetch(2, make_rss("b"), "y-newest", 1),
        make_fetch(3, make_rss("c"), "y-newest", 2),
    ]
    sync_feeds(
        table(
            spark,
            "feed_docs",
            [*append_batch, make_fetch(4, make_rss("d"), "z-newest", 5)],
        ),
        folder,
    )
    overwrite_batch = [
        make_fetch(5, make_rss("e"), "x-newest", 3),
        make_fetch(6, make_rss("late"), "z-newest", 4),
    ]
    result = sync_feeds(table(spark, "feed_docs", overwrite_batch), folder, "overwrite")
    assert collect_tuples(result.rows, "guid") == [("b",), ("c",), ("d",), ("e",)]


def test_overwrite_parses_and_writes_only_new_documents(spark, folder, monkeypatch):
    monkeypatch.setattr(store, "PARTS_PER_FOLD", 3)
    documents = [
        make_fetch(1, make_rss("a"), "x-newest"),
        make_fetch(2, make_rss("b"), "x-frontpage"),
        make_fetch(3, make_rss("c"), "y-newest"),
    ]

    def sync(*new_documents):
        documents.extend(new_documents)
        existing_files = set(Path(folder).rglob("*.parquet"))
        result = sync_feeds(
            table(spark, "feed_docs", documents),
            folder,
            "overwrite",
            dataset="refreshed_raw",
        )
        return result, [
            str(path) for path in set(Path(folder).rglob("*.parquet")) - existing_files
        ]

    sync()
    result, new_files = sync()
    assert (result.report["documents"], new_files) == (0, [])
    result, new_files = sync(make_fetch(4, make_rss("d"), "x-newest", 1))
    assert result.report["documents"] == 1
    assert collect_tuples(
        spark.read.parquet(*new_files).filter("item_no > 0"), "guid"
    ) == [("d",)]
    assert collect_tuples(spark.table("refreshed_raw.newest_items"), "guid") == [
        ("c",),
        ("d",),
    ]
    for i, feed in enumerate(("x-newest", "x-newest", "y-newest", "x-newest"), 5):
        result, _ = sync(make_fetch(i, make_rss(i), feed, i))
    assert collect_tuples(result.rows, "guid") == [("7",), ("8",), ("b",)]


def test_rejects_unknown_sync_mode(spark, folder):
    with pytest.raises(ValueError, match="sync mode"):
        sync_feeds(table(spark, "feed_docs", []), folder, "merge")


def test_reads_documents_from_files(spark, folder):
    for path, xml in {
        "site-rss-newest/1.xml": make_rss("café"),
        "jobs/1.xml": make_rss("b"),
    }.items():
        Path(folder, "in", path).parent.mkdir(parents=True)
        Path(folder, "in", path).write_text(xml, encoding="utf-8")
    result = sync_feeds(read_feed_files(spark, f"{folder}/in"), f"{folder}/out")
    assert collect_tuples(result.rows, "table_name", "guid") == [
        ("jobs_items", "b"),
        ("newest_items", "café"),
    ]
