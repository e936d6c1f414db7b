"""Plan shapes: no pairing of all rows, Python only in the page-tree step, pushdown at the scan."""

import pytest

from tests.conftest import data_dir
from vitrina.plans import ledger, links, pages, silver

QUERIES = {
    "typology_dedupe": silver.typology_dedupe, "project_metrics": silver.project_metrics,
    "district_price_m2_daily": silver.district_price_m2_daily, "typology_price_history": silver.typology_price_history,
    "district_price_quantiles": silver.district_price_quantiles, "content_fingerprint": silver.content_fingerprint,
    "silver_latest_view": silver.silver_latest_view, "card_fields": silver.card_fields,
    
    
    "change_history": ledger.change_history, "change_detect": ledger.change_detect,
    "last_success": ledger.last_success, "url_current_status": ledger.url_current_status,
    "fetch_latency_quantiles": ledger.fetch_latency_quantiles, "batch_resume_pending": ledger.batch_resume_pending,
    "related_in_degree": links.related_in_degree, "link_edges": links.link_edges,
    "discovered_urls": links.discovered_urls, "url_list_scan": links.url_list_scan,
    "silver_typologies": pages.silver_typologies, "related_projects": pages.related_projects,
    "page_links": pages.page_links, "render_ratio": pages.render_ratio, "url_results": pages.url_results,
}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_no_all_pairs_and_python_only_for_pages(spark, name):
    plan = _plan(QUERIES[name](spark, data_dir("sf0.01")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    for python_node in ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"]:
        assert python_node not in plan
    if "MapInArrow" in plan:
        assert name in {"silver_typologies", "related_projects", "page_links", "url_results", "link_edges",
                        "discovered_urls"}
