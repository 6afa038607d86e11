"""Test boilerplate removal against exact distinct site counts."""

import random
from collections import defaultdict

from cityreach.llm.boilerplate import find_boilerplate_lines, remove_lines
from tests.llm.support import (
    documents,
    sort_rows,
    edge_case_rows,
    random_text,
    collect_sorted,
)


def brute_force(rows, min_sites):
    sites_by_line = defaultdict(set)
    for _, text, _, site in rows:
        for line in (text or "").split("\n"):
            if site is not None and line.strip(" \t\r"):
                sites_by_line[line.strip(" \t\r")].add(site)
    for doc_id, text, _, _ in rows:
        lines = [] if text is None else text.split("\n")
        retained_lines = [
            line
            for line in lines
            if len(sites_by_line[line.strip(" \t\r")]) < min_sites
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_detects_boilerplate_by_distinct_sites_not_frequency(spark, limit_broadcasts):
    limit_broadcasts(0)
    rng = random.Random(1)
    rows = edge_case_rows() + [
        (doc_id, f"own footer\n{random_text(rng, 5)}", None, "hot")
        for doc_id in range(200)
    ]
    rows += [
        (200 + n, f"shared\r\n\n{random_text(rng, 5)}\n  shared", None, site)
        for n, site in enumerate(["a", "b", ""])
    ]
    rows += [
        (300 + n, "just below\n", None, site)
        for n, site in enumerate(["a", "b", "b", None])
    ]
    rows += [
        (None, "shared", None, None),
        (-6, "stays\nshared", None, "a"),
        (-6, "stays\nshared", None, "a"),
    ]
    docs = documents(spark, rows)
    actual = collect_sorted(
        remove_lines(docs, find_boilerplate_lines(docs, min_sites=3))
    )
    assert actual == sort_rows(brute_force(rows, 3))
    assert sum(row[3] for row in actual) == 9


def test_uses_exact_counts_instead_of_sketch_estimates_near_threshold(spark):
    site_counts = [*range(390, 411), 20, 1500]
    rows = [
        (
            site,
            "\n".join(f"on {n} sites" for n in site_counts if site < n),
            None,
            str(site),
        )
        for site in range(1500)
    ]
    actual = find_boilerplate_lines(
        documents(spark, rows), min_sites=400, sketch_bits=7
    ).collect()
    assert sorted(row.sites for row in actual if row.is_exact) == list(range(400, 411))
    (approx_count,) = (row.sites for row in actual if not row.is_exact)
    assert approx_count != 1500 and 1000 < approx_count < 2000


def test_empty_table(spark):
    docs = documents(spark, [])
    assert remove_lines(docs, find_boilerplate_lines(docs)).collect() == []
