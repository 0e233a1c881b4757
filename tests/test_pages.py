"""Pages that visitors request together, against listing every set of every visit."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

import pytest

from conftest import tables_dir
from wordloom.jobs import logs
from wordloom.operators import web


@pytest.mark.parametrize("scale, one_in", [("sf0.001", 1000), ("odd", 1000), ("odd", 50)])
def test_page_sets(spark, scale, one_in):
    visits = {}
    lines = {(r.path, r.line_offset): r for r in logs.access_log(spark, tables_dir(scale)).collect() if r.logged_at}
    table = spark.createDataFrame([(*key, r.line, r.logged_at) for key, r in lines.items()], "path string, line_offset long, line string, logged_at timestamp_ntz")
    for r in web.with_request(table).where("client is not null").collect():
        address = re.search(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}", r.line)
        if address:
            page = "/".join("*" if re.search("[0-9]", part) else part for part in r.target.split("/"))
            visits.setdefault((address[0], r.logged_at.date()), set()).add(page)
    counts, frequent, size = Counter(), [{page} for pages in visits.values() for page in pages], 2
    alone = Counter(page for pages in visits.values() for page in pages)
    often = {page for page, n in alone.items() if n * one_in >= len(visits)}
    while frequent:
        found = Counter(c for pages in visits.values() for c in combinations(sorted(pages & often, key=str.encode), size))
        frequent = {pages: n for pages, n in found.items() if n * one_in >= len(visits)}
        counts.update(frequent)
        often, size = {page for pages in frequent for page in pages}, size + 1
    assert {r.pages: r.visits for r in logs.pages_visited_together(spark, tables_dir(scale), one_in).collect()} == {" ".join(p): n for p, n in counts.items()}


def test_ids_in_paths_become_stars(spark):
    rows = [("/img/7.png", "/img/*"), ("/a1/b/2?x", "/*/b/*"), ("/", "/"), ("/a//b3", "/a//*"), ("/" + "x" * 20000, "/" + "x" * 20000)]
    found = spark.createDataFrame(rows, "target string, page string").select(web.page(), "page").collect()
    assert all(a == b for a, b in found)
