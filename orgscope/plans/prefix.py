"""One account's repositories whose names start with a prefix, from its landed listing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgscope.operators.catalog import filter_name_prefix
from orgscope.operators.pages import flatten_pages, judge_pages, kept_pages, select_name_created
from orgscope.session import materialize


def prefix_report(pages: DataFrame, account: str, prefix: str, kind: str = "user") -> DataFrame:
    """``(name, created_at)`` of the account's records whose name starts with ``prefix``.

    Reads the account's listing of ``kind`` up to its first bad page, so a failure
    keeps what came before it. The names and creation texts are as the code host
    sent them, in listing order (page, then position); nothing is parsed.
    """
    listing = pages.where((F.col("handle") == account) & (F.col("kind") == kind))
    verdicts = materialize(judge_pages(listing), "page-verdicts")
    records = flatten_pages(kept_pages(listing, verdicts))
    return select_name_created(filter_name_prefix(records, prefix).orderBy("page", "position"))
