"""Archives read back whole, and after damage that the test makes on purpose."""

import io
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import warc

RNG = random.Random(3)


def parts(plain):
    import zlib

    out = []
    for i in range(40):
        payload = RNG.randbytes(RNG.randrange(3_000)) if i % 7 else b"WARC/1.1 quoted \x1f\x8b\x08 " * 20
        data = warc.record(f"<urn:page:{i}>", "http://x", payload, "<urn:page:0>" if i % 11 == 10 else None)
        packer = zlib.compressobj(6, wbits=31)
        out.append(data if plain else packer.compress(data) + packer.flush())
    return out


def ids(found):
    return [int(r["record_id"].split(":")[2][:-1]) for r in found if "record_id" in r]


@pytest.mark.parametrize("plain", [True, False])
@pytest.mark.parametrize("step", [700, 5_000, 1 << 30])
def test_damage_costs_only_the_damaged_records(plain, step):
    members = parts(plain)
    whole = b"".join(members)
    broken = [bytearray(m) for m in members]
    for i in (3, 4, 20):  # flipped bytes within the record
        broken[i][len(broken[i]) // 2] ^= 0xFF
    broken[30] = broken[30][: len(broken[30]) // 2]  # cut short
    broken[39] = broken[39][:-20]
    for data, lost in ((whole, set()), (b"".join(broken), {3, 4, 20, 30, 39})):
        source = pa.PythonFile(io.BytesIO(data), "r")
        found = [r for at in range(0, len(data), step) for r in warc.salvage(source, at, at + step)]
        assert ids(found) == [i for i in range(40) if i not in lost]
        spans = sorted((r["start"], r["end"]) for r in found)
        # Records and gaps together cover the file.
        assert spans[0][0] == 0 and spans[-1][1] == len(data) and all(a[1] == b[0] for a, b in zip(spans, spans[1:]))


def test_repeats_are_revisits(spark):
    rows = [(1, "u", "aa"), (2, None, "b"), (3, "u", "aa"), (4, "u", None), (5, "u", ""), (6, "u", "ß" * 200_000), (7, "u", "aa")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    write = lambda d, least: warc.write(d, F.col("page_id").cast("string"), F.col("url"), F.col("html"), F.col("page_id"), least)
    got = {int(r.record_id): r for r in warc.read(write(df, 0)).collect()}
    assert {i: (r.type, r.refers_to, r.payload_bytes) for i, r in got.items()} == {
        1: ("response", None, 2), 2: ("response", None, 1), 3: ("revisit", "1", 2), 4: ("response", None, 0), 5: ("revisit", "4", 0), 6: ("response", None, 400_000), 7: ("revisit", "1", 2),
    }
    assert bytes(got[6].payload).decode() == "ß" * 200_000 and got[3].payload_digest == got[1].payload_digest
    assert {r.type for r in warc.read(write(df, 3)).collect()} == {"response"}
    assert warc.read(write(df.limit(0), 0)).count() == 0


def test_pages_without_an_id_are_kept(spark, tmp_path):
    rows = [(None, "http://a/", "alone"), (None, "http://b/", "shared"), (4, "http://c/", "shared"), (None, "http://d/", "twice"), (None, "http://e/", "twice"), (5, None, None)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = [(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in warc.archive_pages(spark, str(tmp_path)).collect()]
    want = [(None, 5, "response", None), (None, 6, "revisit", 4), (4, 6, "response", None), (None, 5, "response", None), (None, 5, "response", None), (5, 0, "response", None)]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_every_range_has_a_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "RANGE_BYTES", 1_000)
    files = spark.createDataFrame([(f"file://{tmp_path}/x", 40_000)], "path string, length long")
    assert warc.read(files).rdd.getNumPartitions() == 40
