"""Per-slice display views against a plain reading of the display rules, on real tables."""

from __future__ import annotations

from collections import defaultdict

import pytest

from sheetfold.plans import flow_jobs
from tests.brute_views import breadcrumb, views
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def expected(spark):
    d = data_dir("sf0.01")
    fp = flow_jobs.load_flows(spark, d)
    se = [r.asDict() for r in fp.slice_edges.collect()]
    vals = [r.asDict() for r in fp.values.collect()]
    min_ids = defaultdict(lambda: 10**9)
    for r in fp.nodes.collect():
        min_ids[(r.graph, r.label)] = min(min_ids[(r.graph, r.label)], r.node_id)
    roots = {r.graph: r.root for r in fp.roots.collect()}
    colours = defaultdict(dict)
    for r in fp.colours.collect():
        colours[r.graph][r.label] = r.colour
    up = {}
    best = {}
    for r in fp.ordered.collect():
        k = (r.graph, r.target)
        if k not in best or r.edge_order > best[k]:
            best[k], up[k] = r.edge_order, r.source
    return d, views(se, vals, min_ids, roots, colours, up), roots, colours, up


def _by_key(df, field):
    return {(r.graph, r.province_slice, r.year_slice, r.node): r[field] for r in df.collect()}


@pytest.mark.parametrize("query,field", [
    ("node_levels", "level"), ("node_order", "display_order"), ("share_of_parent", "share"),
    ("propagate_branch_color", "colour"), ("node_labels", "label"), ("node_labels", "edge_text"),
])
def test_view_field(spark, expected, query, field):
    d, want_views, _, _, _ = expected
    got = _by_key(getattr(flow_jobs, query)(spark, d), field)
    want = {(*k, n): f[field] for k, nodes in want_views.items() for n, f in nodes.items()}
    assert len(want) > 100
    bad = [(k, got.get(k), v) for k, v in want.items() if got.get(k) != v]
    assert not bad and set(got) == set(want), f"{len(bad)} differ, e.g. {bad[:3]}"


def test_parents(spark, expected):
    d, want_views, _, _, _ = expected
    got = {(r.graph, r.province_slice, r.year_slice, r.node): r.parent
           for r in flow_jobs.node_parents(spark, d).collect()}
    for k, nodes in want_views.items():
        for n, f in nodes.items():
            assert got[(*k, n)] == f["parent"]


def test_breadcrumbs(spark, expected):
    d, _, roots, colours, up = expected
    rows = flow_jobs.node_breadcrumbs(spark, d).collect()
    assert rows
    per_slice = defaultdict(list)
    for r in rows:
        want = breadcrumb(r.node, roots[r.graph], {t: s for (g, t), s in up.items() if g == r.graph})
        assert r.breadcrumb == want
        first = want.split(" > ")[0]
        assert r.colour == colours[r.graph].get(first, "#999999")
        per_slice[(r.graph, r.province_slice, r.year_slice)].append(r)
    for rs in per_slice.values():
        order = [r.node for r in sorted(rs, key=lambda r: r.crumb_order)]
        assert order == [r.node for r in sorted(rs, key=lambda r: (r.breadcrumb, r.node))]


def test_flow_view_rows(spark, expected):
    d, want_views, _, _, _ = expected
    got = {(r.graph, r.province_slice, r.year_slice, r.node): r for r in flow_jobs.flow_view(spark, d).collect()}
    want = {(*k, n): f for k, nodes in want_views.items() for n, f in nodes.items()}
    assert set(got) == set(want)
    for k, f in want.items():
        r = got[k]
        assert (r.level, r.parent, r.display_order, r.share, r.colour, r.label) == (
            f["level"], f["parent"], f["display_order"], f["share"], f["colour"], f["label"]), k
        assert r.value > 0 and r.value == (r.outflow if r.outflow > 0 else r.inflow)
