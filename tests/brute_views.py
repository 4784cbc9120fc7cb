"""A direct, per-slice reading of the display rules of flow views, used to check the jobs.

It starts from slice edges and node values (themselves checked against SQL) and walks
each slice in plain Python.
"""

from __future__ import annotations

import math
from collections import defaultdict


def compact(v: int) -> str:
    def part(unit, suffix):
        tenths = (v * 10 + unit // 2) // unit
        whole, frac = divmod(tenths, 10)
        return (str(whole) if frac == 0 else f"{whole}.{frac}") + suffix
    if v >= 1_000_000:
        return part(1_000_000, "M")
    if v >= 1_000:
        return part(1_000, "k")
    return str(v)


def share(v: int, p: int) -> float:
    return math.floor((v * 2000 + p) / (p * 2)) / 10.0 if p > 0 else 0.0


def views(slice_edges, values, min_ids, roots, colours, unsliced_parent):
    """Per (graph, province_slice, year_slice): dict node -> fields."""
    by_slice = defaultdict(list)
    for e in slice_edges:
        by_slice[(e["graph"], e["province_slice"], e["year_slice"])].append(e)
    vals = defaultdict(dict)
    for v in values:
        vals[(v["graph"], v["province_slice"], v["year_slice"])][v["node"]] = v["value"]
    out = {}
    for key, edges in by_slice.items():
        g = key[0]
        root = roots[g]
        val = vals[key]
        nodes = [n for n, v in val.items() if v > 0]
        l1 = {e["target"] for e in edges if e["source"] == root}
        l2 = {e["target"] for e in edges if e["source"] in l1} - l1
        l3 = {e["target"] for e in edges if e["source"] in l2} - l1 - l2
        level = {}
        for n in nodes:
            if n == root:
                level[n] = 0
            elif n in l1:
                level[n] = 1
            elif n in l2:
                level[n] = 2
            elif n in l3:
                level[n] = 3
            else:
                p = min_ids[(g, n)]
                level[n] = 1 if p <= 1 else 2 if p <= 5 else 3
        entering = defaultdict(list)
        for e in edges:
            entering[e["target"]].append(e)
        parent = {t: max(es, key=lambda e: e["first_order"])["source"] for t, es in entering.items()}
        first_in = {t: min(es, key=lambda e: e["first_order"]) for t, es in entering.items()}
        pos = {}
        top = sorted([n for n in nodes if level[n] <= 1], key=lambda n: (level[n], -val[n], n))
        for n in top:
            pos[n] = len(pos)
        for lv in (2, 3):
            cur = [n for n in nodes if level[n] == lv]
            def k(n):
                p = parent.get(n)
                if p is None:
                    return (0, 0, -val[n], n)
                pp = pos.get(p, 0) if p in level and level[p] < lv else 0
                return (1, pp, -val[n], n)
            for n in sorted(cur, key=k):
                pos[n] = len(pos)
        colour = {}
        branches = sorted([e for e in edges if e["source"] == root and e["target"] in colours.get(g, {})],
                          key=lambda e: e["first_order"])
        children = defaultdict(set)
        for e in edges:
            children[e["source"]].add(e["target"])
        for b in branches:
            c = colours[g][b["target"]]
            frontier = {b["target"]}
            reach = set(frontier)
            for _ in range(3):
                frontier = {t for s in frontier for t in children[s]}
                reach |= frontier
            for n in reach:
                colour[n] = c
        res = {}
        for n in nodes:
            fi = first_in.get(n)
            sh = None
            if fi is not None:
                sh = share(val[n], val.get(fi["source"], 0) if val.get(fi["source"], 0) > 0 else 0)
            v = compact(val[n])
            suffix = f" ({v}, {sh:.1f}%)" if fi is not None else f" ({v})"
            width = 60 - len(suffix)
            name = n[:max(width, 0)] + "..." if len(n) > width else n
            edge_text = (f"{fi['source']} → {fi['target']}\nValue: {compact(fi['value'])}" if fi is not None else None)
            res[n] = {
                "level": level[n], "parent": parent.get(n), "display_order": pos[n], "share": sh,
                "colour": "#808080" if n == root else colour.get(n, "#999"),
                "label": name + suffix, "edge_text": edge_text,
            }
        out[key] = res
    return out


def breadcrumb(node, root, unsliced_parent):
    path = [node]
    cur = node
    while len(path) < 4:
        p = unsliced_parent.get(cur)
        if p is None or p == root:
            break
        path.insert(0, p)
        cur = p
    if len(path) == 1:
        return f"{node} > {node} (0)"
    return " > ".join(path) + " (0)"
