"""URL rules against every rule tried on every URL."""

import random
import re

from pyspark.sql import functions as F

from ledgerlens.llm import urls


def slow_split(url):
    if not url or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.match("[^/?#]*", rest)[0]
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), re.match("[^?#]*", rest[len(host) :])[0]


def slow_best(target, rules):
    fits = [r for r in rules if re.search(r.regex(), target)]
    best = max(fits, key=lambda r: (r.tier, len(r.pattern), r.label, r.verdict), default=None)
    return best and (best.label, best.verdict)


def test_index_finds_what_trying_all_rules_finds(spark):
    rng = random.Random(4)
    hosts = ["a.example.net", "EXAMPLE.com", "free-bets.example.org", "net", "xnet", "x.casino.io", "ads-tracker.de", "adult-x.org", "öl.org"]
    paths = ["", "/", "/en/1", "/de/", "/fr/a/../net/", "/slots/9?x=1", "/EN/", "/a#b", "?q=/en/", "//en/"]
    rows = [None, "", "no scheme", "http://", "a://b://c/d", "http://x\ny.net/z", *(f"{rng.choice(['http', 'ftp'])}://{rng.choice(hosts)}{rng.choice(paths)}" for _ in range(150))]
    rules = [*urls.DEFAULT_RULES, urls.Rule("||example*/fr/*/net", "block", "wild"), urls.Rule("er", "allow", "part of a word")]
    df = spark.createDataFrame([(i, u, "taken") for i, u in enumerate(rows)], "page_id long, url string, verdict string")
    host, path = urls.split_url(F.col("url"))
    split = df.select("page_id", host.alias("host"), path.alias("path")).withColumn("target", F.concat("host", "path"))
    got = {r.page_id: (r.host, r.path) for r in split.collect()}
    assert got == {i: slow_split(u) for i, u in enumerate(rows)}
    judged = {r.target: (r.label, r.verdict) for r in urls.judge(split, rules, "target").collect()}
    for i in got:
        assert judged.get("".join(got[i])) == slow_best("".join(got[i]), rules), got[i]
    assert urls.judge(split, [], "target").count() == 0 and urls.judge(split.limit(0), rules, "target").count() == 0
