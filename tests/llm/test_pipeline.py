"""Stages of the corpus pipeline on small made-up documents."""

from collections import Counter

from corpus_pipeline import free_of_benchmarks, known_language, one_of_each_group

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows, columns=COLUMNS):
    return spark.createDataFrame([(i, t, None, "s", len(t or "")) for i, t in rows], columns)


def test_unlabelled_documents_with_letters_stay(spark):
    docs = documents(spark, [(1, "some words"), (2, "12 ?!"), (3, None), (4, "ü"), (5, "")])
    assert sorted(r.doc_id for r in known_language(spark, docs, "").collect()) == [1, 4]


def test_one_row_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(None, text), (None, text + " more"), (None, "alone"), (5, text), (5, text), (4, text + " end"), (4, "other")]
    rows += [(7, "again"), (7, "again"), (None, "unnamed"), (None, "unnamed"), (8, None), (8, None)]
    found = one_of_each_group(spark, documents(spark, rows), "").collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter(
        [(None, "alone"), (4, text + " end"), (4, "other"), (7, "again"), (None, "unnamed"), (8, None), (8, None)]
    )


def test_contaminated_rows_go_one_by_one(spark, tmp_path):
    item = " ".join(f"q{i}" for i in range(20))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, item), (None, "clean"), (3, "so " + item), (3, "clean too"), (3, "clean too")]
    found = free_of_benchmarks(spark, documents(spark, rows), str(tmp_path)).collect()
    assert sorted(r.text for r in found) == ["clean", "clean too", "clean too"]


def test_columns_named_like_results_stay_as_they_are(spark):
    rows = [(1, "some words", "en", 7, "mine"), (2, "einige Worte", "de", None, "x"), (3, "?", "en", 1, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int, lang_pred string")
    found = known_language(spark, docs, "")
    assert found.columns == docs.columns and sorted(map(tuple, found.collect())) == rows[:2]
