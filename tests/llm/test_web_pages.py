"""URL verdicts and web archives. All pages and addresses are made up."""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
import random
from collections import Counter, defaultdict

import pytest
from pyarrow import fs

from mergeline.llm.url_filter import ALPHABET, LONGEST, HostRule, judge_urls
from mergeline.llm.web_archive import read_archives, records_in, write_archives

RULES = [HostRule("org/", True), HostRule("example.org/es/", False), HostRule("com/de/", False)]
URLS = {
    "http://A.Example.ORG/x?q=/es/": ("a.example.org", "/x", "org/", "allow"),
    "https://example.org/es/1#top": ("example.org", "/es/1", "example.org/es/", "block"),
    "https://notexample.org/es/1": ("notexample.org", "/es/1", "org/", "allow"),
    "https://example.org": ("example.org", "", None, None),
    "x://com/de/": ("com", "/de/", "com/de/", "block"),
    "https://b.com/DE/": ("b.com", "/DE/", None, None),
    "no address": ("", "", None, "allow"),
    "http://first.com/a://second.org/": ("first.com", "/a://second.org/", None, None),
    None: ("", "", None, "allow"),
}


def test_hosts_paths_and_rules(spark):
    rows = [(i, url) for i, url in enumerate(URLS)] * 3
    pages = spark.createDataFrame(rows, "page_id long, url string").selectExpr("*", "'extra' as id", "'extra' as host", "1 as gram")
    judged = judge_urls(pages, RULES).collect()
    assert Counter(r.page_id for r in judged) == Counter(i for i, _ in rows)
    for r in judged:
        host, path, rule, verdict = list(URLS.values())[r.page_id]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == (verdict or r.verdict) and r.verdict in ("allow", "block")
    assert judge_urls(pages.limit(0), RULES).count() == 0


def spelled_chances(urls: list[str]):
    """The logarithm of a URL's mean chance for each character, counted one by one."""
    seen = Counter()
    for url in urls:
        text = f"^{url}$"
        for at in range(1, len(text)):
            seen.update((text[at - n : at], text[at]) for n in range(min(at, LONGEST - 1) + 1))
    after, kinds = Counter(), Counter()
    for (context, _), n in seen.items():
        after[context] += n
        kinds[context] += 1

    def chance(context, char):
        if not context:
            return (seen["", char] + 1) / (after[""] + len(ALPHABET) + 1)
        shorter = chance(context[1:], char)
        return (seen[context, char] + kinds[context] * shorter) / (after[context] + kinds[context]) if after[context] else shorter

    def mean(url):
        text = f"^{url}$"
        return sum(math.log(chance(text[max(0, at - LONGEST + 1) : at], text[at])) for at in range(1, len(text))) / (len(text) - 1)

    return mean


def test_scores_equal_a_plain_count(spark):
    # Made-up addresses; those under .org and .net are known, the others are not.
    good = [f"site{i % 3}.org/articles/the-{w}" for i, w in enumerate(["river", "garden", "river", "bridge", "library"])]
    bad = [f"win{i}.net/free-{w}/{i}{i}" for i, w in enumerate(["cash", "casino", "prizes", "cash"])]
    other = ["else.com/articles/the-garden", "win.com/free-casino/77", "x.io", "_~%/zzz"]
    rows = [(i, f"http://{url}") for i, url in enumerate([*good, *bad, *other])]
    rules = [HostRule("org/", True), HostRule("net/", False)]
    scores = {r.page_id: r.score for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    allow, block = spelled_chances(good), spelled_chances(bad)
    expected = [allow(url) - block(url) for url in [*good, *bad, *other]]
    # Scores are differences from a threshold that all URLs share.
    for i, value in enumerate(expected):
        assert scores[i] - scores[0] == pytest.approx(value - expected[0], abs=1e-9)


def test_unknown_urls_are_judged_by_their_spelling(spark):
    pick = random.Random(1)
    name = lambda parts: "".join(pick.choice(parts) for _ in range(4))
    calm, loud = ["ver", "lin", "mos", "tal"], ["win", "bet", "xxx", "777"]
    rows = [(i, f"http://{name(loud if i % 2 else calm)}.{'com/de' if i % 2 else 'org'}/{i}") for i in range(300)]
    rows += [(1000 + i, f"http://{name(loud if i % 2 else calm)}.net/{i}") for i in range(100)]
    judged = {r.page_id: r for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string"), RULES).collect()}
    right = sum(judged[1000 + i].verdict == ("block" if i % 2 else "allow") for i in range(100))
    assert right >= 95 and all(judged[1000 + i].rule is None for i in range(100))


def pages() -> list[tuple]:
    pick = random.Random(2)
    rows = [(i, f"http://example.com/{i}", f"<p>{pick.random()}</p>" * pick.choice([1, 50, 3000])) for i in range(60)]
    rows += [(100 + i, "http://example.com/copy", rows[i % 3][2]) for i in range(9)]
    # A payload that holds the start of a gzip member and of a record.
    rows += [(200, "bad\r\nheader: x", "\x1f\x8b\x08 WARC/1.1\r\n\r\n"), (201, None, None), (202, "u", ""), (203, "é", "é" * 10)]
    return rows


@pytest.mark.parametrize("split, least", [(1 << 24, 0), (777, 0), (5000, 20)])
def test_archives_return_every_page(spark, scratch, split, least):
    table = spark.createDataFrame(pages(), "page_id long, url string, html string").selectExpr("*", "'extra' as digest", "1 as payload")
    archives = write_archives(table.repartition(3), scratch, min_revisit_bytes=least)
    same = defaultdict(list)
    for page, _, html in pages():
        same[(html or "").encode()].append(page)
    expected = Counter()
    for page, _, html in pages():
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        stored = max(same[payload]) if len(payload) >= least else page
        expected[page, "response" if page == stored else "revisit", None if page == stored else stored, len(payload), digest] += 1
    records = read_archives(archives, scratch, split_bytes=split, payloads=True).collect()
    assert Counter((r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in records) == expected
    assert all(bytes(r.payload) == (dict((p, h) for p, _, h in pages())[r.page_id] or "").encode() for r in records if r.record_type == "response")


def test_splits_are_read_side_by_side(spark, scratch):
    from pyspark.sql import functions as F

    table = spark.createDataFrame(pages(), "page_id long, url string, html string")
    archives = write_archives(table.coalesce(1), scratch)
    size = archives.agg(F.sum("size")).first()[0]
    records = read_archives(archives, scratch, split_bytes=size // 8)
    assert records.select(F.spark_partition_id()).distinct().count() > 3


def test_an_empty_table_has_no_archives(spark, scratch):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(write_archives(none, scratch), scratch).count() == 0


def test_ranges_own_the_records_that_start_in_them(scratch):
    noise = bytes(random.Random(3).randbytes(40_000)).replace(b"\x1f", b"\x1f\x8b\x08")
    records = [b"WARC/1.1\r\n\r\n" + bytes([i]) + noise[: i * 700] for i in range(40)]
    data = b"".join(gzip.compress(r, 0) for r in records)
    with open(f"{scratch}/a", "wb") as f:
        f.write(data)
    for size in (1000, 4096, 70_001, len(data)):
        with fs.LocalFileSystem().open_input_file(f"{scratch}/a") as file:
            found = [r for start in range(0, len(data), size) for r in records_in(file, start, min(start + size, len(data)))]
        assert found == records
