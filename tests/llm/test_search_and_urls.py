"""Vector searches against brute force, and url verdicts against written cases. All input is made up."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from funnelworks.llm import exactsearch, neighbours, urls

NAN = float("nan")


def _vectors(count: int) -> list[tuple[int, list | None]]:
    random = np.random.default_rng(2)
    rows = [(k, v) for k, v in enumerate((random.normal(size=(count, 16)) / 4).tolist())]
    # Copies, a repeated key, and vectors that take no part.
    rows += [(count + k, rows[3][1]) for k in range(40)] + [rows[7]]
    return rows + [(5000, None), (5001, []), (5002, [NAN] * 16), (5003, [None] * 16), (5004, [0.0] * 16)]


def _best(rows, query, vector, k):
    scored = sorted((-float(np.dot(vector, v)), key) for key, v in rows if key != query)
    return [(rank, key, -s) for rank, (s, key) in enumerate(scored[:k], 1)]


def _by_query(found) -> dict[int, list]:
    out: dict[int, list] = {}
    for r in sorted(found.collect()):
        out.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    return out


def test_exact_top_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(exactsearch, "SHARD_ROWS", 300)
    rows = _vectors(900)
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    got = _by_query(exactsearch.exact_top(frame, frame.filter("vec_id % 50 = 3"), 10))
    usable = [(k, np.floor(np.float32(v).astype(float) * 1024)) for k, v in rows if v and v[0] is not None and v[0] == v[0]]
    assert got == {k: _best(usable, k, v, 10) for k, v in usable if k % 50 == 3}
    assert exactsearch.exact_top(frame.limit(0), frame.limit(0)).count() == 0


def test_neighbours_recall(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 600)
    rows = _vectors(1500)
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = _by_query(neighbours.nearest_neighbours(frame, frame.filter("vec_id % 20 = 3"), 20))
    usable = [(k, np.array(v)) for k, v in rows if v and v[0] is not None and v[0] == v[0] and any(v)]
    want = {k: _best(usable, k, v, 20) for k, v in usable if k % 20 == 3}
    hits = sum(len({x[1] for x in got[k]} & {x[1] for x in w}) for k, w in want.items())
    assert got.keys() == want.keys() and hits >= 0.9 * sum(map(len, want.values()))


def test_url_parts_rules_and_verdicts(spark):
    pages = ["http://A.ORG/x?q", None, "no scheme", "a://b?c", "http://m.Example.org/es/1#x", "https://x.com/de/1",
             "http://casino-win.net/en/1", "http://garden.net/en/1", "https://xorg/", "http://y.org"]
    frame = spark.createDataFrame([(k, u) for k, u in enumerate(pages)], "page_id bigint, url string")
    got = [tuple(r)[1:5] for r in urls.url_verdicts(frame).orderBy("page_id").collect()]
    assert got[0] == ("a.org", "/x", "org/", "allow")
    assert got[1][:3] == got[2][:3] == ("", "", None)
    assert got[3][:3] == ("b", "", None)
    assert got[4] == ("m.example.org", "/es/1", "example.org/es/", "block")
    assert got[5] == ("x.com", "/de/1", "com/de/", "block")
    assert got[6] == ("casino-win.net", "/en/1", None, "block")
    assert got[8][2] is None and got[9][2] is None
    assert urls.url_verdicts(frame.limit(0)).count() == 0


def test_joined_names_are_split():
    counts = {"garden": 50, "stone": 50}
    assert urls.split_name("gardenstone", counts, 101) == ["garden", "stone"]
    assert urls.split_name("zq", counts, 101) == ["zq"]


def test_joined_names_are_split_beside_many_other_words(spark):
    # Two hundred thousand distinct path words of eight letters.
    word = F.translate(F.format_string("%08d", F.col("id")), "0123456789", "qzjxkvbwyh")
    path = F.concat_ws("-", F.collect_list(word))
    wide = spark.range(200_000).groupBy(F.expr("id % 2000").alias("page_id")).agg(path.alias("path"))
    rule = F.when(F.col("page_id") % 2 == 0, "com/de/").otherwise("org/")
    pages = wide.select("page_id", F.concat(F.lit("http://a."), rule, "path").alias("url"))
    more = spark.createDataFrame([(-1, "http://cheapcasinopills.net/"), (-2, "http://gardenstone.net/")], pages.schema)
    found = urls.url_verdicts(pages.unionByName(more)).filter("page_id < 0")
    assert {r.page_id: r.verdict for r in found.collect()} == {-1: "block", -2: "allow"}
