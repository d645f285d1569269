"""Token store, web archive and url filter: what is written comes back, odd rows included."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from msgstats.llm import archive, reputation, token_store
from msgstats.llm.shared import new_folder
from msgstats.llm.tokens import tokenizer_path


def test_tokens_are_found_by_key(spark):
    with open(tokenizer_path()) as file:
        spelled = file.read()
    rows = [(i * 7 % 501, f"Text number {i}, it's <|endoftext|> ééé {'word ' * (i % 9)}") for i in range(501)]
    rows += [(5, "second copy"), (5, None), (None, "no id"), (10**12, "")]
    path = new_folder(spark, "tokens")
    token_store.write_token_store(spark.createDataFrame(rows, "doc_id long, text string"), path, spelled, end_id=2)
    keys = spark.createDataFrame([(i, c) for i in {r[0] for r in rows} | {777_777} for c in range(4)], "doc_id long, copy int")
    found = token_store.read_documents(spark, path, token_store.locate(spark, path, keys), with_ids=True).collect()
    tokenizer = Tokenizer.from_str(spelled)
    expected = sorted(((i is not None, i or 0), tokenizer.encode(t or "", add_special_tokens=False).ids + [2]) for i, t in rows)
    got = sorted(((r["doc_id"] is not None, r["doc_id"] or 0), np.frombuffer(r["ids"], "<u4").tolist()) for r in found)
    assert got == expected
    by_place = sorted(found, key=lambda r: r["start"])
    assert [r["start"] for r in by_place] == [0, *np.cumsum([r["n_tokens"] for r in by_place])[:-1]]
    assert [r["doc_id"] or -1 for r in by_place] == sorted(r["doc_id"] or -1 for r in found)
    assert token_store.fetch(spark, path, [14, 777_777])[14].tolist() == dict((k[1], v) for k, v in expected if k[0])[14]


@pytest.mark.parametrize("n", [1, 2, 5, 3000])
def test_perfect_hash_fills_every_slot(n):
    h1, h2 = np.random.default_rng(n).integers(0, 2**63, (2, n), dtype=np.uint64)
    _, slot = token_store.perfect_hash(h1, h2)
    assert sorted(slot.tolist()) == list(range(n))


def test_archive_gives_back_every_record(spark):
    rows = [(3, "http://a.example/\r\nx", "same"), (1, None, "same"), (2, "u", "é" * 3000), (4, "u", None), (9, "u", "")]
    rows += [(1, None, "same"), (None, "u", "same")]
    path = new_folder(spark, "archive")
    archive.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    records = archive.read_archive(spark, path).collect()
    assert spark.read.parquet(f"{path}/payloads").count() == 3
    assert len(records) == len(rows)
    for r in records:
        payload = next(html or "" for page, _, html in rows if page == r["page_id"]).encode()
        assert bytes(r["payload"]) == payload and r["payload_bytes"] == len(payload)
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        head, _, rest = bytes(r["record"]).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        assert ("WARC-Profile" in fields) == (r["record_type"] == "revisit")
        assert fields["WARC-Type"] == r["record_type"] and int(fields["Content-Length"]) == len(rest) - 4
        assert rest.endswith((payload if r["record_type"] == "response" else b"") + b"\r\n\r\n")
    kinds = sorted((r["page_id"] or 99, r["record_type"], r["refers_to"]) for r in records if r["payload_bytes"] == 4)
    assert kinds[:2] == [(1, "response", None), (1, "revisit", 1)] and kinds[2:] == [(3, "revisit", 1), (99, "revisit", 1)]
    assert {(r["page_id"], r["refers_to"]) for r in records if r["payload_bytes"] == 0} == {(4, None), (9, 4)}


def test_damaged_payload_fails_the_read(spark):
    path = new_folder(spark, "archive")
    archive.write_archive(spark.createDataFrame([(1, "u", "text")], "page_id long, url string, html string"), path)
    other = new_folder(spark, "archive")
    spark.read.parquet(f"{path}/records").write.parquet(f"{other}/records")
    spark.read.parquet(f"{path}/payloads").withColumn("payload", F.lit(b"tampered")).write.parquet(f"{other}/payloads")
    with pytest.raises(Exception, match="damaged payload"):
        archive.read_archive(spark, other).collect()


RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/fr/")]


def test_rules_decide_first(spark):
    urls = {
        "http://Example.COM/en/1": ("example.com", "/en/1", "example.com/en/", "block"),
        "https://a.www.example.com/en/?q": ("a.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://example.com#x": ("example.com", "", None, "allow"),
        "x://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://a.net/fr": ("a.net", "/fr", None, "allow"),
        "http://a.net/fr/x://y/": ("a.net", "/fr/x://y/", "net/fr/", "block"),
        "no host": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, HOST string")
    judged = spark.createDataFrame([], "page_id long, good boolean")
    found = reputation.filter_urls(pages, judged, RULES).collect()
    assert {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in found} == urls


def test_bad_hosts_are_blocked_and_small_ones_follow_their_domain(spark):
    hosts = {"good.a.org": (300, 0.95), "bad.a.org": (300, 0.05), "one.b.org": (200, 0.1), "two.b.org": (200, 0.1), "new.b.org": (1, 1.0)}
    rows, page = [], 0
    for host, (n, share) in hosts.items():
        for k in range(n):
            rows.append((page, f"http://{host}/{k}", k < share * n))
            page += 1
    table = spark.createDataFrame(rows, "page_id long, url string, good boolean")
    found = reputation.filter_urls(table.select("page_id", "url"), table.select("page_id", "good"), [])
    verdicts = {r["host"]: r for r in found.dropDuplicates(["host"]).collect()}
    assert verdicts["good.a.org"]["verdict"] == "allow"
    assert {verdicts[h]["verdict"] for h in ("bad.a.org", "one.b.org", "two.b.org")} == {"block"}
    assert verdicts["new.b.org"]["reputation"] < 0.6  # one good page says little against its domain
    assert found.count() == len(rows)


def test_hosts_without_judged_pages_follow_their_domain_or_suffix(spark):
    judged = {"a.bad.org": 0, "b.bad.org": 0, "a.good.org": 1, "b.good.org": 1, "x.junk": 0, "y.junk": 0, "y.fine": 1, "z.fine": 1}
    rows = [(f"http://{host}/{k}", good) for host, good in judged.items() for k in range(300)]
    new = {"new.bad.org": "block", "new.good.org": "allow", "new.junk": "block", "new.fine": "allow", "new.else": "allow"}
    rows += [(f"http://{host}/", None) for host in new]
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id long, url string, good int")
    labels = table.where("good is not null").select("page_id", F.col("good").cast("boolean").alias("good"))
    found = reputation.filter_urls(table.select("page_id", "url"), labels, []).collect()
    assert len(found) == len(rows)
    assert {r["host"]: r["verdict"] for r in found if r["host"] in new} == new
    assert all(r["reputation"] is not None for r in found)


def test_registered_domain(spark):
    hosts = ["a.b.example.com", "x.example.co.uk", "localhost", "example.org"]
    row = spark.createDataFrame([(h,) for h in hosts], "host string").select(*reputation.registered_domain(F.col("host"))).collect()
    assert [tuple(r) for r in row] == [("example.com", "com"), ("example.co.uk", "co.uk"), ("localhost", "localhost"), ("example.org", "org")]
