"""Small input tables sampled from a few edge-case values, so nulls, ties, duplicates and collisions are common.

All data is synthetic, including the malformed documents and the credentials in URLs.
"""

import json
import random
from datetime import timedelta
from functools import partial

from tests.support import timestamp_at, write_rows

TEXTS = (None, "", " ", "a", "A", "a ", "é", "é", "\U0001f680", "～", "b,c", "x\ny")
COLUMN_NAMES = (None, "", "id", "ID", "name", "É", "é", "*", "a", "b", "c", "d", "e")
TYPES = (None, "", "INT64", "int64", "STRING")
DATES = (
    None,
    "",
    "yesterday",
    "Tue, 03 Mar 2026 10:15:00 +0530",
    "Sun, 03 Mar 2026 23:59:59 -0945",
    "Tue, 03 Mar 2026 10:15:00 GMT",
    "Tue, 03 Mar 2026 10:15:00 GMT\n",
    "Tue, 31 Feb 2026 10:15:00 GMT",
    "Tue, 3 Mar 2026 10:15:00 GMT",
    "Tue, 03 Mar 2026 10:15:00 Z",
    "2026-03-03T10:15:00Z",
    "2026-03-03T00:15:00+14:00",
    "1969-12-31T23:15:00-00:30",
    "2026-03-03T25:15:00Z",
    "2026-13-03T10:15:00Z",
    "2026-03-03T10:15:00",
    "2026-03-03 10:15:00Z",
)
LINKS = (
    None,
    "",
    "g1",
    "g1#2",
    "g2#3#4",
    "#1",
    "HTTPS://WWW.Site.example:80/a",
    "http://www.www.site.example?q",
    "https://www./a",
    "ftp://site.example",
)
FEEDS = (
    "a-rss-frontpage",
    "b-rss-frontpage",
    "a-rss-newest",
    "newest",
    "a-newcomments",
    "a-Newest",
    "a-",
    "a-ü/ =%",
)


def dataset(name, environment="PROD"):
    return f"urn:li:dataset:(urn:li:dataPlatform:bigquery,{name},{environment})"


def job(flow, task):
    return f"urn:li:dataJob:(urn:li:dataFlow:(airflow,{flow},prod),{task})"


class EdgeCaseTables:
    """Generates rows for each input table through a method named after that table."""

    def __init__(self, seed):
        self.random = random.Random(seed)
        self.table_ids = [
            f"{project}.{schema}.{name}"
            for project in ("wh-prod", "WH-prod")
            for schema in ("news", "Stg_News", "stg_news", "tmp_news")
            for name in "abcd"
        ]

    def write(self, output_dir, table_names):
        for name in table_names:
            write_rows(f"{output_dir}/{name}.parquet", name, getattr(self, name)())

    def pick(self, *choices):
        return self.random.choice(choices)

    def mostly(self, default, *edge_cases):
        return default if self.random.random() < 0.85 else self.pick(*edge_cases)

    def some(self, factory, max_size=4):
        return self.mostly(
            [
                self.mostly(factory(), None)
                for _ in range(self.random.randint(0, max_size))
            ],
            None,
        )

    def instant(self):
        """Return a random timestamp, often on or one microsecond from a day, hour or cutoff boundary."""
        base_ts = timestamp_at(
            days=self.pick(0, 1, 2, 6, 7, 13, 14, 15, 17, 19, 22, 25),
            hours=self.pick(0, 0, 1, 2),
        )
        return base_ts + timedelta(
            microseconds=self.pick(0, 0, 0, 1, -1, 1500, 60_000_000)
        )

    def with_copies(self, rows):
        rows = rows + self.random.choices(rows, k=len(rows) // 4)
        self.random.shuffle(rows)
        return rows

    def document(self, fields):
        """Return JSON whose fields may be missing, null or numeric, or occasionally an invalid or empty payload."""
        fuzzed = {
            name: value if self.random.random() < 0.93 else self.pick(None, 7)
            for name, value in fields.items()
        }
        text = json.dumps(
            {
                name: value
                for name, value in fuzzed.items()
                if self.random.random() < 0.95
            }
        )
        return self.mostly(
            text,
            None,
            "",
            "null",
            f"[{text}]",
            text[:-1],
            text + " x",
            text + text,
            f" {text}\n",
            "{}",
        )

    def feed_docs(self):
        def make_elements(tag, *texts):
            return "".join(
                f"<{tag}>{self.pick(*texts)}</{tag}>"
                for _ in range(self.pick(0, 1, 1, 1, 1, 2))
            )

        def make_item():
            texts = (
                "",
                " \n",
                "a",
                "\ta &amp; b ",
                "<![CDATA[ <item>&amp;</item> ]]>",
                "x<!-- y -->z",
                " &#233;",
            )
            children = [
                make_elements(tag, *texts)
                for tag in (
                    "title",
                    "link",
                    "pubDate",
                    "author",
                    "dc:creator",
                    "category",
                )
            ]
            children.append(
                make_elements(
                    "guid", "", "g1", " g1 ", "g2", "g3", "G3", "g8", "g9"
                ).replace("<guid>", '<guid a="1">')
            )
            self.random.shuffle(children)
            return self.mostly(f"<item>{''.join(children)}</item>", "<item/>")

        def make_xml():
            items = "\n".join(make_item() for _ in range(self.pick(0, 1, 2, 5)))
            body = f'<rss version="2.0" xmlns:dc="urn:dc"><channel><title>t</title>{items}</channel></rss>'
            text = (
                self.pick("", '<?xml version="1.0"?>\n', "<!-- <html> -->")
                + body
                + self.pick("", "\n", "<!-- x -->")
            )
            malformed = (
                None,
                "",
                " ",
                text[:-3],
                text + "x",
                body + body,
                text + "<a/>",
                f"<html>{body}</html>",
                "<rss/>",
            )
            return (
                text
                if self.random.random() < 0.7
                else self.pick(*malformed, text.replace("<title>t", "<title>a & b"))
            )

        return [
            dict(
                fetch_id=i,
                feed_name=self.pick(*FEEDS),
                feed_url="u",
                fetched_at=self.instant(),
                xml=make_xml(),
            )
            for i in range(120)
        ]

    def raw_items(self):
        tables = (
            "frontpage_items",
            "frontpage_items",
            "newest_items",
            "newest_items",
            "newcomments_items",
            "Newest_items",
        )
        rows = [
            dict(
                raw_id=i,
                table_name=self.pick(*tables),
                load_id=self.random.randrange(120),
                extracted_at=self.instant(),
                guid=self.mostly(
                    self.pick("g1", "g1", "g2", f"g{self.random.randrange(60)}"),
                    None,
                    "",
                    "G1",
                ),
                title=self.mostly("t", *TEXTS),
                author=self.mostly("a", *TEXTS),
                link=self.pick("g1#1", self.pick(*LINKS)),
                published=self.pick(*DATES),
                description=self.pick(*TEXTS),
            )
            for i in range(500)
        ]
        return self.with_copies(rows)

    def sync_bindings(self):
        servers = (
            None,
            "",
            "HTTP://h",
            "h:80",
            "http://",
            "https://u:p@h:8443/api?x=a@b",
            "http://h?a",
            "http://h#a",
        )
        return [
            dict(
                binding_id=i,
                airflow_dag=self.mostly(
                    self.pick("d0", "d1", "d2"), None, "", "d(", " d0"
                ),
                airflow_task=self.mostly(
                    self.pick("t0", "t1", "t2"), None, "", "t,", "T0"
                ),
                airbyte_connection_id=self.mostly(
                    f"c{self.random.randrange(42)}", None, "", "C1"
                ),
                airbyte_server_url=self.pick("http://h:8000/api/", self.pick(*servers)),
                environment=self.mostly(
                    self.pick(None, "prod", "dev"), "", "PROD", "a)"
                ),
                extra_keys=self.mostly(
                    [], None, [None], ["b", "B", "b", None, "", "\U0001f680", "～"]
                ),
            )
            for i in range(300)
        ]

    def sync_connections(self):
        def make_stream():
            return dict(
                name=self.mostly(self.pick(*"abcd"), None, "", "x,y", " a"),
                sync_mode=self.pick(
                    None, "full_refresh_overwrite", "incremental_append"
                ),
                destination_object_name=self.pick(None, "", "b"),
                namespace=self.pick(None, "n"),
            )

        return [
            dict(
                connection_id=f"c{i}",
                name=f"connection {i}",
                status=self.mostly("active", "inactive", "Active"),
                source_id=self.mostly(
                    f"source{self.random.randrange(12)}", "gone", "workspace1"
                ),
                destination_id=self.mostly(
                    f"destination{self.random.randrange(12)}", "gone", "source1"
                ),
                workspace_id=self.mostly(
                    f"workspace{self.random.randrange(12)}", "gone", "source1"
                ),
                prefix=self.mostly(self.pick(None, ""), "p_", "("),
                streams=self.some(make_stream),
            )
            for i in range(40)
        ]

    def sync_resources(self):
        names = (
            "Team A",
            " team_a! ",
            "Téam A",
            "Téam B",
            "Ком",
            "",
            "Straße 9",
            "İệ",
        )
        return [
            dict(
                resource_id=f"{kind}{i}",
                kind=kind,
                name=self.pick(*names),
                connector_type=self.pick(None, "rss"),
                configuration=self.document(
                    dict(
                        project_id=self.mostly("wh-prod", ""),
                        dataset_id="news",
                        dataset_location="eu",
                        url="u",
                    )
                ),
            )
            for kind in ("workspace", "source", "destination")
            for i in range(12)
        ]

    def sync_manifests(self):
        def make_entry():
            fields = dict(
                id=f"c{self.random.randrange(45)}",
                name=self.pick("n", ""),
                upstream_datajob=job("d0", "t0"),
                downstream_dataset=dataset(
                    f"wh-prod.news.{self.pick(*'abcd')}", self.mostly("PROD", "prod")
                ),
            )
            corrupted = {
                **fields,
                self.pick(*fields): self.pick(None, 1, "", "a,b", job("d", "t") + "\n"),
            }
            return self.mostly(fields, corrupted, corrupted, None, "text")

        def make_body():
            workspace = dict(
                id=self.mostly("w", 1, ""),
                name=self.mostly("My Team", None, "", "a,b"),
                base_url="http://h/",
            )
            entries = self.mostly(
                [make_entry() for _ in range(self.pick(0, 1, 3))], {}, "[]"
            )
            return self.document(
                dict(
                    workspace=workspace,
                    environment="prod",
                    connections=entries,
                    notes=[1],
                )
            )

        return [dict(manifest_id=i, body=make_body()) for i in range(150)]

    def dag_defs(self):
        def make_task():
            return dict(
                task_id=self.mostly(f"t{self.random.randrange(4)}", None, "", "T0"),
                stage=self.mostly(self.pick(0, 1, 2), None, -1, 4, 2**31 - 1),
                task_type=self.pick("sync", "sync", "build", None),
            )

        return [
            dict(
                dag_id=dag_id,
                tags=self.some(lambda: self.pick(*TEXTS)),
                tasks=self.some(make_task, 12),
            )
            for dag_id in ("d0", "d1", "d2", "D0", "", "a,b", "tmp_d", "d3", "d4")
        ]

    def run_events(self):
        rows = []
        for _ in range(900):
            task_id = self.pick(None, "t0", "t1", "t2", "")
            start = self.instant()
            execution = dict(
                dag_id=self.mostly(
                    self.pick("d0", "d1", "d2"), None, "", "tmp_d", "TMP_d", "xtmp_"
                ),
                run_id=f"r{self.random.randrange(80)}",
                task_id=task_id,
                try_number=self.mostly(int(task_id is not None), 1, 2),
            )
            for _ in range(self.pick(1, 2, 2, 3, 4)):
                state = self.pick(
                    "running",
                    "running",
                    "running",
                    "success",
                    "success",
                    "failed",
                    "upstream_failed",
                    "queued",
                )
                micros = self.pick(
                    0, 1, -1, 999, 5_000_000, 7_001_000, 3_600_000_000, 3_600_000_001
                )
                event_ts = start + timedelta(microseconds=micros * (state != "running"))
                rows.append(
                    dict(
                        execution,
                        event_id=len(rows),
                        state=state,
                        event_ts=event_ts,
                        received_at=event_ts,
                    )
                )
        return self.with_copies(rows)

    def node_ids(self):
        kinds = (
            "model",
            "model",
            "test",
            "source",
            "test",
            "seed",
            "model",
            "snapshot",
            "exposure",
            "test",
        )
        return [f"{kinds[i % len(kinds)]}.p.n{i}" for i in range(90)]

    def build_nodes(self):
        ids = self.node_ids()

        def make_declared_column():
            return dict(
                name=self.pick(*COLUMN_NAMES),
                data_type=self.pick(*TYPES),
                description=self.pick(*TEXTS),
            )

        def make_meta_entry():
            values = (
                None,
                "",
                "true",
                "TRUE",
                "true\n",
                " true",
                "1",
                "3",
                "12",
                "$1\\",
                "a\nb",
                "{value}",
            )
            return dict(
                name=self.pick(None, "has_pii", "tier", "owner", "Owner"),
                value=self.pick(*values),
            )

        def pick_dependency(node_index):
            return self.mostly(
                self.pick(*ids[: node_index or 1]),
                "model.p.gone",
                "model.p.gone",
                self.pick(*ids),
                ids[node_index],
            )

        return [
            dict(
                node_id=node_id,
                kind=node_id.partition(".")[0],
                name=self.pick(*"abcd"),
                package=self.pick("p", "q", ""),
                project="wh-prod",
                dataset=self.mostly("news", " news\t"),
                target_name=self.pick("prod", "prod", "PROD", "dev"),
                staging_dataset=self.mostly(None, "", " Stg_News "),
                layer=self.pick(None, "core", "core", "Core", "staging", ""),
                custom_schema=self.pick(None, "", "\t news\r\n", " news"),
                materialization=self.pick(
                    None, "view", "table", "table", "incremental", "seed", f"rare{i}"
                ),
                path=self.pick(
                    None,
                    "models/staging/a.sql",
                    "models/core/x/a.sql",
                    "models/core_x/a.sql",
                    "Models/core/a",
                ),
                description=self.pick(*TEXTS),
                depends_on=self.some(partial(pick_dependency, i), 3),
                declared_columns=self.some(make_declared_column),
                meta=self.some(make_meta_entry),
                test_type=self.pick(None, "unique", "not_null", "not_null", "unique"),
                test_column=self.pick(None, "id", "ID", "id", "name"),
            )
            for i, node_id in enumerate(ids)
        ]

    def build_results(self):
        rows = [
            dict(
                invocation_id=f"i{invocation}",
                node_id=node_id,
                status=self.pick(
                    "pass",
                    "pass",
                    "fail",
                    "fail",
                    "warn",
                    "error",
                    "skipped",
                    "success",
                    "success",
                ),
                failures=self.pick(None, 0, 3),
                execution_ms=self.pick(None, 0, -4, 10, 250, 4000),
                bytes_processed=self.pick(None, 0, 1000, 1000, 10**9),
                finished_at=self.instant(),
            )
            for node_id in [*self.node_ids()[5:], "test.p.retired", "model.p.retired"]
            for invocation in self.random.sample(range(40), self.pick(1, 2, 5, 25))
        ]
        return self.with_copies(rows)

    def warehouse_tables(self):
        def make_column_mapping():
            columns = self.pick(
                ("*", "*"), (self.pick(*COLUMN_NAMES), self.pick(*COLUMN_NAMES))
            )
            source = self.mostly(self.pick(*self.table_ids), None, "p.d.gone")
            return dict(dst_column=columns[0], src_table=source, src_column=columns[1])

        def make_view_sql():
            tokens = (
                "'",
                '"',
                "`",
                "\\",
                "--",
                "\n",
                "/*",
                "*/",
                " ",
                "`a.b`",
                "`a..c`",
                "`a.b.c.d`",
                "`p.d.gone`",
            )
            return "".join(
                self.pick(self.pick(*tokens), f"`{self.pick(*self.table_ids)}`")
                for _ in range(14)
            )

        return [
            dict(
                zip(("project", "dataset", "table_name"), table_id.split(".")),
                table_id=table_id,
                kind=self.pick("table", "table", "view", "external"),
                table_columns=self.some(
                    lambda: dict(
                        name=self.pick(*COLUMN_NAMES), data_type=self.pick(*TYPES)
                    ),
                    30,
                ),
                column_map=self.some(make_column_mapping, 2),
                view_sql=self.pick(None, make_view_sql()),
            )
            for table_id in self.table_ids[1:]
        ]

    def change_log(self):
        urns = [
            *map(dataset, self.table_ids),
            *(
                dataset(name)
                for name in ("plain", "a..b.", "a/b.c", "a.b/c.d", "a,b", "", " a ")
            ),
            *(job("d0", task) for task in ("t0", "t1", "", "t(")),
            "urn:li:dataFlow:(airflow,d0,prod)",
            "urn:li:dataFlow:(airflow,d0,prod)\n",
            "URN:li:dataFlow:(airflow,d0,prod)",
            "",
            "\U0001f680",
            "～",
        ]

        def pick_urn():
            return self.mostly(self.pick(*urns), "unlisted", 5)

        def make_field():
            return self.mostly(
                dict(
                    name=self.pick(None, 1, "", "a", "A", "b"),
                    type=self.pick(*TYPES, 2),
                ),
                "a",
            )

        payload_factories = {
            "info": lambda: dict(
                name=self.pick(*TEXTS),
                description=self.pick(*TEXTS),
                owner=self.pick(*TEXTS),
            ),
            "tags": lambda: dict(
                tags=self.some(
                    lambda: self.pick(
                        "deprecated", "certified", "Certified", "", 1, *urns[-2:]
                    )
                )
            ),
            "schema": lambda: dict(fields=self.some(make_field)),
            "lineage": lambda: dict(
                upstreams=self.some(pick_urn, 3), outlets=self.some(pick_urn, 1)
            ),
            "Info": lambda: dict(name="n"),
        }
        aspects = [self.pick(*payload_factories) for _ in range(700)]
        rows = [
            dict(
                seq=i,
                urn=self.pick(urns[1], self.pick(*urns), self.pick(*urns)),
                aspect=aspect,
                payload=self.document(payload_factories[aspect]()),
                emitted_at=self.instant(),
                producer=self.pick("loader", "builder", ""),
            )
            for i, aspect in enumerate(aspects)
        ]
        return self.with_copies(rows)

    def schema_log(self):
        def make_fields():
            return self.some(
                lambda: dict(name=self.pick(*COLUMN_NAMES), type=self.pick(*TYPES)), 6
            )

        rows = [
            dict(
                seq=1000 + i,
                urn=dataset(
                    self.pick(*self.table_ids, "p.d.gone"), self.mostly("PROD", "DEV")
                ),
                aspect="schema",
                payload=self.document(dict(fields=make_fields())),
                emitted_at=self.instant(),
                producer="crawler",
            )
            for i in range(120)
        ]
        return self.with_copies(rows)

    def build_artifacts(self):
        ids = ["a", "A", "b", "c.d", "e", "", "é"]

        def fuzz_fields(**defaults):
            fuzzed = {
                name: self.mostly(value, None, 7, "x", [], {})
                for name, value in defaults.items()
            }
            return {
                name: value
                for name, value in fuzzed.items()
                if self.random.random() < 0.9
            }

        def make_map(keys, factory):
            return {
                key: self.mostly(factory(), None, "x")
                for key in self.random.sample(keys, 5)
            }

        def make_node():
            return fuzz_fields(
                resource_type=self.pick(
                    "model", "model", "source", "seed", "snapshot", "test", "analysis"
                ),
                **{
                    name: self.pick("p", "q", "")
                    for name in ("database", "schema", "name", "original_file_path")
                },
                **{name: self.pick(None, name) for name in ("alias", "identifier")},
                depends_on=fuzz_fields(
                    nodes=self.some(lambda: self.pick(*ids, "unknown", 3))
                ),
                columns=make_map(
                    COLUMN_NAMES[1:], lambda: fuzz_fields(data_type=self.pick(*TYPES))
                ),
                meta=fuzz_fields(has_pii=True),
            )

        def make_table():
            def make_column():
                return fuzz_fields(
                    type=self.pick(*TYPES), index=self.pick(1, 2, 10, 1.5)
                )

            return fuzz_fields(columns=make_map(COLUMN_NAMES[1:], make_column))

        def make_result():
            metrics = dict(
                failures=self.pick(0, 3, 2.5, True),
                execution_time=self.pick(2, 0.125, 1e-9, 1e300, "1"),
            )
            return fuzz_fields(
                unique_id=self.pick(*ids),
                status=self.pick("pass", "error"),
                timing=[None],
                **metrics,
            )

        body_factories = {
            "manifest.json": lambda: dict(
                nodes=make_map(ids, make_node), sources=make_map(ids, make_node)
            ),
            "catalog.json": lambda: dict(
                sources=make_map(ids, make_table), nodes=make_map(ids, make_table)
            ),
            "run_results.json": lambda: dict(
                metadata=fuzz_fields(invocation_id="i"),
                results=self.some(make_result, 12),
            ),
            "Manifest.json": lambda: dict(nodes=make_map(ids, make_node)),
        }
        return [
            dict(
                artifact_id=i,
                folder=f"f{self.random.randrange(15)}",
                file_name=name,
                written_at=self.pick(timestamp_at(), timestamp_at(days=1)),
                body=self.document(body_factories[name]()),
            )
            for i, name in enumerate(self.random.choices(list(body_factories), k=150))
        ]
