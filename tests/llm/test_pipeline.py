"""The stages of the corpus pipeline on a few documents, each with a reason to go, change or stay."""

import hashlib

import pytest

pipeline = pytest.importorskip("corpus_pipeline")

PROSE = "The harbour was quiet when the {} boat came home, and {} people watched from the old wall while the captain {} told them what had happened far out near the northern islands in March."


def test_stages_take_effect(spark, tmp_path):
    item = "Which of the seven northern lighthouses was built first by the monks who kept goats there? The tall white one at Skarvik."
    # The password is made up for this test.
    docs = {
        1: PROSE.format("red", "twelve", "slowly"),
        2: PROSE.format("red", "twelve", "slowly"),
        3: "buy " * 100,
        4: PROSE.format("blue", "some forty curious", "Anna Lind") + " " + item,
        5: "Notes on the new server follow, and they are long enough to be kept by every rule that counts words in a text. " + 'password = "9f8e7d6c5b4a39281706f5e4d3c2b1a098765432" ends here.',
        6: None,
    }
    rows = [(i, t, "en", "s", len(t or "")) for i, t in docs.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r.doc_id: r.text_sha256 for r in pipeline.run(spark, str(tmp_path)).collect()}
    assert set(got) == {1, 5}
    assert got[1] == hashlib.sha256(docs[1].encode()).hexdigest()
    assert got[5] == hashlib.sha256(docs[5].replace("9f8e7d6c5b4a39281706f5e4d3c2b1a098765432", "[SECRET]").encode()).hexdigest()
