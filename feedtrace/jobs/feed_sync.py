"""Load fetched RSS documents into raw tables named after their feeds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtrace.conventions import SOURCE_TABLES
from feedtrace.jobs.result import JobResult, finish
from feedtrace.operators.feeds import (
    FETCH_ORDER,
    get_latest_documents,
    with_target_table,
    rss_items,
    unreadable_documents,
)
from feedtrace.operators.groups import join_summary
from feedtrace.runtime import cached, run_concurrently, collect_aggregates
from feedtrace.sources.raw import FETCH_COLUMNS, RawDataset
from feedtrace.sources.rss import parse_documents

APPEND = "append"
OVERWRITE = "overwrite"

_FETCH_SORT_KEY = f"struct({', '.join(FETCH_ORDER)})"


def sync_feeds(
    documents: DataFrame,
    output: str,
    mode: str = APPEND,
    tables: Sequence[str] | None = None,
    dataset: str | None = None,
) -> JobResult:
    """Sync ``documents`` into the raw dataset at ``output``, creating it if needed.

    ``append`` adds the items of every fetch not yet loaded. ``overwrite`` keeps only the latest readable document per
    feed, regardless of arrival order, and leaves feeds without a new one unchanged. Both modes parse only documents
    that could change the dataset and write only their items. Unreadable documents are quarantined with a reason. The
    sync is idempotent.

    ``tables`` limits the sync to the feeds of those raw tables. If ``dataset`` is set, those tables (by default, the
    article models' sources) are registered under that name in the session catalog.
    """
    if mode not in (APPEND, OVERWRITE):
        raise ValueError(f"Unknown sync mode {mode!r}: use {APPEND} or {OVERWRITE}.")
    raw = RawDataset(documents.sparkSession, output)
    if tables is not None:
        documents = (
            with_target_table(documents)
            .filter(F.col("table_name").isin(list(tables)))
            .drop("table_name")
        )

    # The fetch log and the quarantine each track their own fetches, so a failure between the writes needs no repair.
    pending_df = documents.join(raw.quarantine.read(), "fetch_id", "left_anti")
    if mode == APPEND:
        pending_df = pending_df.join(
            raw.fetches(with_retired=True), "fetch_id", "left_anti"
        )
    else:
        pending_df = _join_latest_fetch(pending_df, raw.fetches(), "left").filter(
            f"newest IS NULL OR {_FETCH_SORT_KEY} > newest"
        )
    with cached(parse_documents(pending_df)) as parsed_df:
        item_count = F.coalesce(F.sum(F.size("items")), F.lit(0))
        counts = collect_aggregates(
            parsed_df,
            documents=F.count("*"),
            unreadable=F.count("reason"),
            items=item_count,
        )
        valid_df, superseded_df = parsed_df.filter(F.isnull("reason")), None
        if mode == OVERWRITE:
            valid_df = get_latest_documents(valid_df.select(*FETCH_COLUMNS, "items"))
            superseded_df = _find_superseded_fetches(raw.fetches(), valid_df, documents)
        writes = (
            [lambda: raw.quarantine.append_if_any(unreadable_documents(parsed_df))]
            if counts["unreadable"]
            else []
        )
        if counts["documents"] > counts["unreadable"] or (
            superseded_df is not None and not superseded_df.isEmpty()
        ):
            writes.append(
                lambda: raw.commit(rss_items(valid_df), valid_df, superseded_df)
            )
        run_concurrently(raw.spark, *writes)
    if dataset is not None:
        raw.expose(dataset, SOURCE_TABLES if tables is None else tables)
    return finish("Feed sync", raw.read(), counts)


def _find_superseded_fetches(
    existing_fetches: DataFrame, new_fetches: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return existing fetches older than a readable fetch of the same feed in ``documents``, new or already loaded."""
    readable_df = new_fetches.select(*FETCH_COLUMNS).unionByName(
        existing_fetches.join(documents, "fetch_id", "left_semi")
    )
    return _join_latest_fetch(existing_fetches, readable_df, "inner").filter(
        f"{_FETCH_SORT_KEY} < newest"
    )


def _join_latest_fetch(df: DataFrame, fetches: DataFrame, how: str) -> DataFrame:
    return join_summary(
        df,
        fetches.groupBy("feed_name").agg(F.expr(f"max({_FETCH_SORT_KEY}) AS newest")),
        ["feed_name"],
        how,
    )
