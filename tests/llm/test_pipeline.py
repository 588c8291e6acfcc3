"""Stages of the corpus pipeline on made-up documents with repeated and missing ids."""

import pytest

import corpus_pipeline as cp

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
COPY = "one two three four five six seven eight nine ten eleven twelve"
OTHER = "red orange yellow green blue indigo violet black white grey brown pink"


def rows(*pairs):
    return [(i, t, "en", "s", len(t or "")) for i, t in pairs]


def kept(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_one_of_each_group_stays_whatever_the_ids(spark, tmp_path):
    docs = spark.createDataFrame(rows((1, COPY), (2, COPY), (2, OTHER), (None, COPY), (None, "lone text here"), (None, None), (5, ""), (6, OTHER + " "), (7, "x y"), (7, "x y")), SCHEMA)
    got = kept(cp.keep_one_of_copies(spark, docs, str(tmp_path)))
    assert got == sorted([(1, COPY), (6, OTHER + " "), (None, "lone text here"), (None, None), (5, ""), (7, "x y")], key=str)


def test_only_the_row_with_a_benchmark_passage_goes(spark, tmp_path):
    spark.createDataFrame([(1, COPY), (2, None), (3, "gone fishing")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame(rows((1, f"so {COPY} so"), (1, OTHER), (None, COPY), (None, OTHER), (4, None), (5, "Gone, fishing!"), (6, "gone home fishing")), SCHEMA)
    got = kept(cp.drop_benchmark_leaks(spark, docs, str(tmp_path)))
    assert got == sorted([(1, OTHER), (None, OTHER), (4, None), (6, "gone home fishing")], key=str)


@pytest.mark.parametrize("stage", [cp.keep_one_of_copies, cp.drop_benchmark_leaks, cp.mask_personal_data])
def test_no_documents(spark, tmp_path, stage):
    spark.createDataFrame([(1, COPY)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = stage(spark, spark.createDataFrame([], SCHEMA), str(tmp_path))
    assert left.count() == 0 and left.columns == list(cp.COLUMNS)
