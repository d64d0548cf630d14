"""Stages of the corpus pipeline on small made-up documents."""

from corpus_pipeline import drop_near_copies, drop_repeated_lines


def test_one_row_of_each_group_of_near_copies_stays(spark):
    river = "the river runs past the old mill and under the stone bridge"
    night = "a quiet night with clear stars above the empty harbour road"
    bread = "fresh bread and warm soup are served at noon in the kitchen"
    rows = [(3, river, "b"), (3, river, "b"), (3, river.upper(), "a"), (5, river, "a"), (None, river, "a"),
            (None, night, "a"), (None, night, "a"), (None, night.upper(), "a"),
            (None, bread, "a"), (None, bread, "a"), (3, "other words under an id that repeats", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    found = sorted((str(r.doc_id), r.text.lower()) for r in kept.collect())
    assert found == [("3", "other words under an id that repeats"), ("3", river),
                     ("None", night), ("None", bread)]


def test_scraps_of_copies_go_and_other_documents_stay(spark):
    shared = [f"line {i} of a passage that several documents hold" for i in range(6)]
    own = [f"sentence {i} that stands in one document only" for i in range(6)]
    rows = [(1, "\n".join(shared), 0), (2, "\n".join([*shared, "new end"]), 0), (3, "\n".join(shared), 0),
            (4, "\n".join([*own, shared[0]]), 0), (5, "short", 0), (6, None, None), (7, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    kept = drop_repeated_lines(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.doc_id: r.text for r in kept.collect()} == {
        1: "\n".join(shared), 4: "\n".join(own), 5: "short", 6: None, 7: ""}
