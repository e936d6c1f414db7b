"""Page extraction queries against a plain-Python reading of every captured page."""

import json

import pyarrow.parquet as pq
import pytest
from tests.conftest import data_dir
from vitrina.functions.html import with_page_tree
from vitrina.operators.pages import with_cards

SCALES = ["sf0.01", "odd"]


def _captures(scale):
    rows = pq.read_table(f"{data_dir(scale)}/captures.parquet").to_pylist()
    return [r for r in rows if r["html"] is not None]


def _by(df, *key):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}


def test_a_filter_on_cards_does_not_search_them_again(spark):
    """Made-up page; pushed below the search, a filter would repeat it for every element."""
    page = spark.createDataFrame([(1, "<div class='x'>a</div>" * 3)], "capture_id bigint, html string")
    empty = with_cards(with_page_tree(page)).filter("coalesce(size(card_texts), 0) = 0")
    plan = empty._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.split("\n") if "Filter" in line.split("(")[0] and "lambda" in line]
    assert [r["capture_id"] for r in empty.collect()] == [1]
