"""The corpus pipeline and its stages on small tables with odd rows."""

from collections import Counter

import corpus_pipeline
import pytest

GOOD = "The river {0} runs past the old mill and the town {0} lies on its far bank, where people meet. "
POOR = "word{0} " * 60

# Texts are made up for the test; the address in one of them belongs to nobody.
TEXTS = [
    *[GOOD.format(f"n{i}") * 3 for i in range(40)],
    *[POOR.format(i) for i in range(40)],
    GOOD.format("n1") * 3,
    "Write to jo.doe@mail.example.org about the mill by the river, where people meet in the old town.",
    "long text about the river and the town " * 2000,
    "",
    None,
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    rows = [(i, text, ["a", "b", None][i % 3], "en", len(text or ""), "x") for i, text in enumerate(TEXTS)]
    rows += [rows[3], (None, TEXTS[5], None, None, None, None)]
    # The last columns bear names that the stages use themselves.
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long, score string")
    docs.selectExpr("*", "score as row", "score as shard", "score as id", "score as plan_key").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 40)) for i in range(80)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_stages_keep_columns_and_take_effect(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, data_dir)
        assert out.columns == docs.columns
        seen[name] = out.collect()
        docs = spark.createDataFrame(seen[name], docs.schema)
    good, once, masked, mixed = (seen[name] for name, _ in corpus_pipeline.STAGES[:-1])
    ids = {r.doc_id for r in good}
    assert set(range(40)) <= ids and not ids & set(range(40, 80))
    assert Counter(r.doc_id for r in once)[3] == 1 and 80 not in {r.doc_id for r in once}
    text = {r.doc_id: r for r in masked}
    assert text[81].text.startswith("Write to <EMAIL> about") and text[81].n_chars == len(text[81].text)
    assert len(masked) == len(once) and {r.doc_id for r in mixed} <= set(text)


def test_whole_run_and_empty_corpus(spark, data_dir, tmp_path):
    rows = corpus_pipeline.run(spark, data_dir).collect()
    assert rows and all(len(r.ids) % 4 == 0 for r in rows)
    for name in ("documents", "labels"):
        spark.read.parquet(f"{data_dir}/{name}.parquet").filter("false").write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
