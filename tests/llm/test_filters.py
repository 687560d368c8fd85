"""Toxicity, licences, benchmark leaks and urls."""

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from tessera.llm.decontamination import drop_leaks, find_leaks
from tessera.llm.jobs import TOXIC_FROM, document_toxicity
from tessera.llm.licenses import BASE_PHRASES, evaluate, scan_licenses
from tessera.llm.toxicity import fold, learn_lexicon, score_toxicity
from tessera.llm.url_filter import PRIOR_STRENGTH, host_reputation, judge_urls, registered_domain


def test_toxicity_on_held_out_labels(spark, data_root):
    tables = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "toxic")
    scored = document_toxicity(spark, tables).join(labels, "doc_id").where("held_out").collect()
    right = [r for r in scored if r.toxic == 1 and r.predicted == 1]
    assert len(right) >= 0.85 * sum(r.toxic for r in scored)
    assert len(right) >= 0.98 * sum(r.predicted for r in scored)


def test_disguises_and_exceptions(spark, odd_docs):
    lexicon = {"idiot": 2.5, "trash": 2.5, "moron*": 2.5}
    # Made-up insults for the test; the second hides letters behind digits and Cyrillic look-alikes.
    texts = ["you idiot", "you 1d\u0456\u043et", "YOU ID!OT", "idiotic", "put it in the trash can", "trash can? trash!", None, "", "x " * 50_000, "moronic"]
    docs = spark.createDataFrame([(k, t, 9.0) for k, t in enumerate(texts)], "doc_id long, text string, score double")
    scores = {r.doc_id: r.score for r in score_toxicity(docs, lexicon).collect()}
    assert [scores[k] >= TOXIC_FROM for k in range(len(texts))] == [True, True, True, False, False, True, False, False, False, True]
    assert fold("\uff29\u0501iot")[0] == "i"
    assert score_toxicity(odd_docs, {}).where("score = 0").count() == odd_docs.count()


def test_lexicon_without_labels(spark, odd_docs):
    labels = spark.createDataFrame([(1, None), (None, 1), (2, 0)], "doc_id long, toxic int")
    assert learn_lexicon(odd_docs, labels) == {}
    assert learn_lexicon(odd_docs, labels.where("false")) == {}


def test_licence_expressions():
    assert evaluate("MIT OR (GPL-2.0-only AND BSD-3-Clause)") == ({"mit", "gpl-2.0-only", "bsd-3-clause"}, 0.9)
    assert evaluate("MIT AND GPL-2.0-only WITH Classpath-exception-2.0") == ({"mit", "gpl-2.0-only"}, 0.5)
    assert [evaluate(x) for x in ("", "MIT OR", "(MIT", "MIT)", "MIT BSD", "OR MIT")] == [None] * 6


def test_licence_scan(spark, odd_docs):
    texts = ["CC BY-NC 4.0; cc-by cc by! cc bY", "GNU General\nPublic License. All rights, reserved", "cc bye", "general public licenses",
             "// SPDX-License-Identifier: Apache-2.0 OR MIT\nall rights reserved", "accc by cc", None, "é cc by"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").union(odd_docs.select("doc_id", "text"))
    for r, text in ((r, t.text) for r, t in zip(scan_licenses(docs).collect(), docs.collect())):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = sorted((k, label) for phrase, label in BASE_PHRASES.items() for k in range(len(words))
                        if words[k:k + len(phrase.split())] == phrase.split())
        assert (r.n_words, r.n_base, r.base_labels) == (len(words), len(places), ",".join(sorted({x for _, x in places})))
        assert (r.first_word, r.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) and 0 <= r.score <= 1
    tagged = scan_licenses(docs.where("doc_id = 4 AND text LIKE '%SPDX%'")).first()
    assert tagged.labels == "apache-2.0,mit,reserved" and tagged.score == 0.9


def test_many_tags_on_one_line(spark):
    tag = "SPDX-License-Identifier: "
    text = " ".join(f"{tag}{name}" for name in ["MIT", "Apache-2.0 OR MIT", "BSD-3-Clause AND"] * 33_334)
    started = time.time()
    found = scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert time.time() - started < 60 and found.labels == "apache-2.0,bsd-3-clause,mit"


def test_leaks(spark, odd_docs, words):
    rng = random.Random(11)
    items = [" ".join(rng.choices(words, k=k)) for k in (15, 30, 59)] + ["too short", None]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    filler = lambda k: " ".join(rng.choices(words, k=k))
    edited = items[2].split()
    edited[2] = "changed"
    texts = {1000: f"{filler(80)} {items[0].replace('b', 'B')}, {filler(9)}", 1001: items[1], 1002: f"{filler(5)} {' '.join(edited)}",
             1003: " ".join(items[2].split()[:25]), 1004: f"too short {filler(30)}", 1005: f"{items[0]} {items[1]}"}
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    found = {(r.doc_id, r.item_id): r for r in find_leaks(docs, benchmark).collect()}
    assert set(found) == {(1000, 0), (1001, 1), (1002, 2), (1005, 0), (1005, 1)}
    assert found[1000, 0].first_word == 80 and found[1000, 0].similarity == 1.0
    clean = drop_leaks(docs, benchmark)
    assert clean.count() == docs.count() - 4 and clean.columns == docs.columns
    assert find_leaks(docs, benchmark.where("false")).count() == 0


def test_urls(spark):
    urls = {"https://A.Example.NET/en/1?x#y": ("a.example.net", "/en/1", "example.net/en/", "allow"),
            "http://example.net/de/": ("example.net", "/de/", "net/", "block"),
            "http://notexample.com/de/1": ("notexample.com", "/de/1", None, "allow"),
            "http://x.example.com/de/1": ("x.example.com", "/de/1", "example.com/de/", "block"),
            "ftp://b.org/fr/#a": ("b.org", "/fr/", "org/fr/", "allow"),
            "http://b.net?q=/": ("b.net", "", None, "allow"), "no scheme/": ("", "", None, "allow"), None: ("", "", None, "allow"),
            "": ("", "", None, "allow"), "x://\u0130.com/a://b/": ("\u0130.com", "/a://b/", None, "allow")}
    bad = {f"http://www.casino.com/{k}": ("www.casino.com", f"/{k}", None, "block") for k in range(40)}
    good = {f"http://shop.com/{k}": ("shop.com", f"/{k}", None, "allow") for k in range(40)}
    rows = [*urls.items(), *bad.items(), *good.items()]
    pages = spark.createDataFrame([(k, u, "extra") for k, (u, _) in enumerate(rows)], "page_id long, url string, bad string")
    labels = spark.createDataFrame([(k, "casino" in (u or "")) for k, (u, _) in enumerate(rows) if k % 2] + [(None, True), (3, None)],
                                   "page_id long, bad boolean")
    found = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, labels).collect()}
    assert found == {k: expected for k, (_, expected) in enumerate(rows)}
    assert judge_urls(pages.where("false"), labels).count() == 0
    assert judge_urls(pages, labels.where("false")).where("rule IS NULL AND verdict = 'block'").count() == 0


def test_unlabelled_hosts_follow_their_registered_domain(spark):
    # Made-up hosts: 40 labelled pages each, then pages without labels.
    labelled = {"www.casino.com": True, "www.bets.co.uk": True, "a.shop.com": False, "b.news.com": False, "www.paper.co.uk": False}
    unlabelled = {"cdn.casino.com": "block", "casino.com:8080": "block", "m.bets.co.uk": "block", "m.paper.co.uk": "allow",
                  "other.co.uk": "allow", "c.shop.com": "allow", "other.com": "allow"}
    hosts = [host for host in labelled for _ in range(40)] + list(unlabelled)
    pages = spark.createDataFrame([(k, f"http://{host}/") for k, host in enumerate(hosts)], "page_id long, url string")
    labels = spark.createDataFrame([(k, labelled[host]) for k, host in enumerate(hosts) if host in labelled], "page_id long, bad boolean")
    found = {r.host: r.verdict for r in judge_urls(pages, labels).collect()}
    assert found == unlabelled | {host: "block" if bad else "allow" for host, bad in labelled.items()}


def test_bounds_by_hand(spark):
    """Rates and bounds recomputed step by step; one bad page doesn't block a host, many do."""
    # Made-up hosts with their numbers of good and bad pages.
    counts = {"one.com": (0, 1), "a.big.com": (0, 40), "b.big.com": (3, 0), "c.big.com": (0, 0), "shop.com": (40, 2), "x.org": (9, 0),
              "casino.org": (0, 40), "new.org": (0, 0), "y.x.org": (0, 3)}
    pages, labels = [], []
    for host, (good, bad) in counts.items():
        for k in range(good + bad + 1):  # the last page has no label
            pages.append((len(pages), host))
            labels += [(len(pages) - 1, k < bad)] if k < good + bad else []
    frame = spark.createDataFrame(pages, "page_id long, host string")
    outcomes = spark.createDataFrame(labels, "page_id long, bad boolean")
    found = {r.host: r for r in host_reputation(frame, outcomes).collect()}

    def total(level, name):
        rows = [v for host, v in counts.items() if ".".join(host.split(".")[-level:] if level else []) == name]
        return sum(g + b for g, b in rows), sum(b for _, b in rows)
    prior = {"": (0.5, 1.0)}
    for level in (1, 2, 3):
        names = {".".join(host.split(".")[-level:]) for host in counts} if level < 3 else set(counts)
        steps = {}
        for name in names:
            above = ".".join(name.split(".")[-(level - 1):]) if level > 1 else ""
            n, bad = total(level, name) if level < 3 else (sum(counts[name]), counts[name][1])
            (all_n, all_bad), (base, weight) = total(level - 1, above), prior[above]
            steps[name] = (n, bad, all_n - n, (all_bad - bad + weight * base) / (all_n - n + weight))
        spread = sum((bad - n * m) ** 2 - n * m * (1 - m) for n, bad, _, m in steps.values())
        room = sum(n * (n - 1) * m * (1 - m) for n, bad, _, m in steps.values())
        least, most = PRIOR_STRENGTH
        strength = most if spread * most <= room else max(least, room / spread - 1)
        prior = {name: (m, max(least, min(strength, others))) for name, (_, _, others, m) in steps.items()}
    for host, (n, bad, _, m) in steps.items():
        weight = prior[host][1]
        rate = (bad + weight * m) / (n + weight)
        spread = 1.64 * (rate * (1 - rate) / (n + weight + 1)) ** 0.5
        assert (found[host].rate, found[host].lower, found[host].upper) == pytest.approx(
            (rate, max(0, rate - spread), min(1, rate + spread)))
    assert {host for host, r in found.items() if r.lower > 0.5} >= {"a.big.com", "casino.org"}
    assert all(found[host].lower <= 0.5 for host in ("one.com", "new.org", "shop.com", "x.org"))


def test_registered_domains(spark):
    expected = {"a.b.bad.com": ("com", "bad.com"), "bad.com.": ("com", "bad.com"), "me@www.bad.com:80": ("com", "bad.com"),
                "x.y.bbc.co.uk": ("co.uk", "bbc.co.uk"), "co.uk": ("co.uk", "co.uk"), "localhost": ("localhost", "localhost"),
                "10.0.0.1:80": ("", "10.0.0.1"), "[::1]:80": ("", "[::1]"), "[::1]": ("", "[::1]"), "": ("", "")}
    hosts = spark.createDataFrame([(host,) for host in expected], "host string")
    assert {r[0]: tuple(r)[1:] for r in hosts.select("host", *registered_domain(F.col("host"))).collect()} == expected


@pytest.mark.parametrize("job", [scan_licenses, lambda d: score_toxicity(d, {"x": 1.0})])
def test_empty_table(no_docs, job):
    assert job(no_docs).count() == 0
