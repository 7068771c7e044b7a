"""Main text extraction from web pages using per-host wrapper induction.

Null pages and pages without text produce empty text, and long pages are never truncated. Pages without a host are
grouped as a single host. Each input row produces one output row, including duplicates and rows with a null id;
duplicate pages never cause an article to be classified as template text. Other columns are ignored, and empty input
produces empty output.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtrace.llm.batches import Row, map_rows
from feedtrace.llm.frames import (
    find_hot_keys,
    cast_id,
    quoted,
    salted_join,
    checkpoint_and_cleanup,
    sanitize_text,
)
from feedtrace.llm.html_tokens import tokenize
from feedtrace.llm.main_content import find_main_blocks
from feedtrace.llm.sketches import Sketch, build_sketch, union
from feedtrace.llm.wrappers import (
    Item,
    Slot,
    align,
    format_wrapper,
    from_json,
    parse_layout,
    to_json,
)

SHARDS_PER_HOST = 64
# A task flushes its partially aggregated layout stats once their sketches hold this many hashes.
HASHES_PER_FLUSH = 1 << 18

_LAYOUT_KEY_EXPR = "substr(unhex(sha2(concat(host, '/', layout), 256)), 1, 16) AS key"
_TOKENIZED_PAGE_SCHEMA = (
    "page_id long, url string, host string, layout string, texts array<string>"
)
_LAYOUT_SCHEMA = """
    host string, layout string, pages long, stories array<long>,
    slots array<struct<chars: long, link_chars: long, texts: array<long>>>"""
_WRAPPER_SCHEMA = "host string, wrapper string, pages long, layouts long"
_SELECTED_BLOCKS_SCHEMA = "key binary, pages long, blocks array<int>"


def extract_main_text(
    pages: DataFrame,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` for each row, with one text block per line.

    Pages with the same host and tag structure are aggregated into one *layout* before any shuffle. A host's layouts
    are merged into its wrapper, and each layout is then aligned with that wrapper to select the text blocks to keep.
    The text blocks are shuffled only once, and the raw HTML is never shuffled.
    """
    pages_with_host = _select_pages_with_host(pages, id_column, url_column, html_column)
    layouts = _aggregate_layouts(pages_with_host)
    selected_blocks = checkpoint_and_cleanup(
        map_rows(
            _colocate_layouts_with_wrappers(layouts, _induce_wrappers(layouts)),
            _select_main_blocks,
            _SELECTED_BLOCKS_SCHEMA,
        )
    )
    tokenized_df = _tokenize_pages(pages_with_host).select(
        "page_id", "url", "key", "texts", F.xxhash64("page_id", "url").alias("spread")
    )
    joined_df = salted_join(
        tokenized_df,
        selected_blocks.drop("pages"),
        "key",
        find_hot_keys(selected_blocks.drop("blocks")),
        salt_by="spread",
    )
    return joined_df.selectExpr(
        "page_id",
        "url",
        r"concat_ws('\n', transform(blocks, block -> texts[block])) AS text",
    )


def infer_host_wrappers(
    pages: DataFrame,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return each ``host`` with its ``wrapper`` as a readable expression and its ``pages`` and ``layouts`` counts."""

    def format_rows(rows: Iterable[Row]) -> Iterator[tuple]:
        return (
            (
                row["host"],
                format_wrapper(_deserialize_wrapper(row)),
                row["pages"],
                row["layouts"],
            )
            for row in rows
        )

    return map_rows(
        _induce_wrappers(
            _aggregate_layouts(
                _select_pages_with_host(pages, id_column, url_column, html_column)
            )
        ),
        format_rows,
        _WRAPPER_SCHEMA,
    )


class _Tally(NamedTuple):
    """Partial aggregate over the pages of one layout. ``stories`` is the same for every slot, so it is stored once."""

    pages: int
    stories: Sketch
    slots: list[Slot]

    def joined(self, other: "_Tally") -> "_Tally":
        slots = list(map(Slot.joined, self.slots, other.slots))
        return _Tally(
            self.pages + other.pages, union(self.stories, other.stories), slots
        )

    @property
    def hashes(self) -> int:
        return len(self.stories) + sum(len(slot.texts) for slot in self.slots)

    @property
    def columns(self) -> tuple:
        return (
            self.pages,
            self.stories,
            [(slot.chars, slot.link_chars, slot.texts) for slot in self.slots],
        )


def _select_pages_with_host(
    pages: DataFrame, id_column: str, url_column: str, html_column: str
) -> DataFrame:
    url = F.col(quoted(url_column)).cast("string")
    host = F.lower(
        F.regexp_extract(
            sanitize_text(url_column),
            r"^\s*(?:(?:[\w+.-]+:)?//)?(?:[^/?#@]*@)?([^/?#:]*)",
            1,
        )
    )
    selected_df = pages.select(
        cast_id(id_column), F.make_valid_utf8(url), host, sanitize_text(html_column)
    )
    return selected_df.toDF("page_id", "url", "host", "html")


def _tokenize_pages(pages_with_host: DataFrame) -> DataFrame:
    def tokenize_rows(rows: Iterable[Row]) -> Iterator[tuple]:
        for row in rows:
            page = tokenize(row["html"])
            yield row["page_id"], row["url"], row["host"], page.layout, page.texts

    return map_rows(pages_with_host, tokenize_rows, _TOKENIZED_PAGE_SCHEMA).selectExpr(
        "*", _LAYOUT_KEY_EXPR
    )


def _aggregate_layouts(pages_with_host: DataFrame) -> DataFrame:
    """Aggregate by host and layout into a ``pages`` count, a ``stories`` sketch and per-slot stats in ``slots``."""
    partial_stats = map_rows(
        pages_with_host.select("host", "html"), _compute_layout_stats, _LAYOUT_SCHEMA
    )
    partial_stats = partial_stats.repartition("host", "layout").sortWithinPartitions(
        "host", "layout"
    )
    return checkpoint_and_cleanup(
        map_rows(partial_stats, _merge_layout_stats, _LAYOUT_SCHEMA).selectExpr(
            "*", _LAYOUT_KEY_EXPR, "1L AS layouts"
        )
    )


def _compute_layout_stats(rows: Iterable[Row]) -> Iterator[tuple]:
    stats_by_layout, num_hashes = {}, 0
    for row in rows:
        page = tokenize(row["html"])
        slots = [
            Slot(len(text), link_chars, build_sketch(text))
            for text, link_chars in zip(page.texts, page.link_chars)
        ]
        key, stats = (row["host"], page.layout), _Tally(
            1, build_sketch(page.story), slots
        )
        if existing := stats_by_layout.get(key):
            stats, num_hashes = existing.joined(stats), num_hashes - existing.hashes
        stats_by_layout[key], num_hashes = stats, num_hashes + stats.hashes
        if num_hashes >= HASHES_PER_FLUSH:
            yield from (
                (*key, *stats.columns) for key, stats in stats_by_layout.items()
            )
            stats_by_layout, num_hashes = {}, 0
    yield from ((*key, *stats.columns) for key, stats in stats_by_layout.items())


def _merge_layout_stats(rows: Iterable[Row]) -> Iterator[tuple]:
    for key, group in groupby(rows, itemgetter("host", "layout")):
        partial_stats = (
            _Tally(
                row["pages"], row["stories"], [Slot(**slot) for slot in row["slots"]]
            )
            for row in group
        )
        yield *key, *reduce(_Tally.joined, partial_stats).columns


def _induce_wrappers(layouts: DataFrame) -> DataFrame:
    """Build one wrapper per host: align its layouts in up to ``SHARDS_PER_HOST`` shards, then merge the results."""
    sharded_df = layouts.withColumn(
        "share", F.pmod(F.xxhash64("key"), F.lit(SHARDS_PER_HOST))
    )
    sharded_df = sharded_df.repartition("host", "share").sortWithinPartitions(
        "host", "share", F.desc("pages"), "key"
    )
    partial_wrappers = map_rows(
        sharded_df,
        partial(_merge_wrappers, itemgetter("host", "share"), _parse_layout_row),
        _WRAPPER_SCHEMA,
    )
    partial_wrappers = partial_wrappers.repartition("host").sortWithinPartitions(
        "host", F.desc("pages"), "wrapper"
    )
    return checkpoint_and_cleanup(
        map_rows(
            partial_wrappers,
            partial(_merge_wrappers, itemgetter("host"), _deserialize_wrapper),
            _WRAPPER_SCHEMA,
        )
    )


def _merge_wrappers(
    key: Callable, read: Callable[[Row], list[Item]], rows: Iterable[Row]
) -> Iterator[tuple]:
    """Merge the wrappers for each ``key`` by progressive alignment, starting with the most frequent."""
    for _, group in groupby(rows, key):
        wrapper, num_pages, num_layouts = [], 0, 0
        for row in group:
            wrapper = align(wrapper, read(row)) if wrapper else read(row)
            num_pages = num_pages + row["pages"]
            num_layouts = num_layouts + row["layouts"]
        yield row["host"], to_json(wrapper), num_pages, num_layouts


def _colocate_layouts_with_wrappers(
    layouts: DataFrame, wrappers: DataFrame
) -> DataFrame:
    """Shard each host's layouts and put the host's wrapper row first in every shard.

    The wrapper is replicated per shard because it is too large to join to every layout row.
    """
    combined_df = wrappers.select("host", "wrapper").unionByName(
        layouts, allowMissingColumns=True
    )
    hot_hosts = find_hot_keys(wrappers.select("host", "layouts"))
    num_shards = F.lit(1)
    if hot_hosts is not None:
        combined_df = combined_df.join(
            F.broadcast(hot_hosts.toDF("host", "shares")), "host", "left"
        )
        num_shards = F.coalesce("shares", num_shards)
    layout_shard = F.array(F.pmod(F.xxhash64("key"), num_shards))
    all_shards = F.sequence(F.lit(0), num_shards - 1)
    sharded_df = combined_df.withColumn(
        "share",
        F.explode(F.when(F.isnull("wrapper"), layout_shard).otherwise(all_shards)),
    )
    return sharded_df.repartition("host", "share").sortWithinPartitions(
        "host", "share", F.isnull("wrapper")
    )


def _select_main_blocks(rows: Iterable[Row]) -> Iterator[tuple]:
    for _, group in groupby(rows, itemgetter("host", "share")):
        wrapper = _deserialize_wrapper(next(group))
        for row in group:
            yield row["key"], row["pages"], find_main_blocks(
                align(wrapper, _parse_layout_row(row, numbered=True))
            )


def _parse_layout_row(row: Row, numbered: bool = False) -> list[Item]:
    slots = (
        Slot(slot["chars"], slot["link_chars"], slot["texts"], row["stories"])
        for slot in row["slots"]
    )
    return parse_layout(row["layout"], slots, row["pages"], numbered)


def _deserialize_wrapper(row: Row) -> list[Item]:
    return from_json(row["wrapper"])
