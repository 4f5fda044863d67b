"""The quality ledger against plain loops over small texts."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from ledgerlens.llm import quality


def slow_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(covered),
    }


def texts():
    rng = random.Random(3)
    made = [None, "", " \n ", "\x1fx", "😀 b", "a\n\na\n a\na", "one " * 5_000, "x|y # & <b>"]
    for _ in range(60):
        part = rng.choices("the of and Straße 中文 x, #".split(), k=rng.randrange(3, 12))
        made.append(rng.choice([" ", "\t", "\n", "\r\n"]).join(rng.choices(part, k=rng.randrange(1, 60)) + part * rng.randrange(1, 4)))
    return made


def test_measures_equal_plain_loops(spark):
    rows = list(enumerate(texts()))
    df = spark.createDataFrame([(i, t, "taken") for i, t in rows], "doc_id long, text string, quality string")
    got = {r.doc_id: r.quality.asDict() for r in quality.ledger(df).collect()}
    for i, t in rows:
        want = slow_measures(t)
        assert {k: got[i][k] for k in want} == want, t


def test_junk_is_rejected_and_prose_kept(spark):
    prose = "Then the old harbour, quiet since May, filled with boats that nobody in the small town had ever seen before."
    junk = ["WHAT!! A!! DEAL!! " * 1 + " ".join(f"ITEM{i}!!" for i in range(30)), " | ".join(f"cell{i}" for i in range(40)), " ".join(w for i in range(9) for w in [f"w{i}"] * 6), prose + "\n" + (prose + "\n") * 4]
    df = spark.createDataFrame([(i, t) for i, t in enumerate([prose, *junk])], "doc_id long, text string")
    got = quality.ledger(df).select("doc_id", quality.passes("v2", F.col("quality.failed")).alias("kept")).collect()
    assert {r.doc_id for r in got if r.kept} == {0}


def test_ablations_equal_a_recount(spark):
    bits = [0, 1, 1, 3, 4, 5, 2, quality.mask(["shouting"])]
    df = spark.createDataFrame([(b,) for b in bits], "failed long")
    got = {r.rule: (r.fails, r.only_this_rule) for r in quality.ablations(df, "v1", "failed").collect()}
    within = [b & quality.mask(quality.POLICIES["v1"]) for b in bits]
    assert got == {r: (sum(b & quality.mask([r]) > 0 for b in within), within.count(quality.mask([r]))) for r in quality.POLICIES["v1"]}
    assert {r.fails for r in quality.ablations(df.limit(0), "v1", "failed").collect()} <= {0}


def test_policy_masks_name_their_rules():
    assert quality.mask(quality.BASE) == 3
    assert all(quality.mask(rules) == sum({quality.mask([r]) for r in rules}) for rules in quality.POLICIES.values())
