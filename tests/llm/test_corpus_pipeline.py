"""The corpus pipeline end to end, on rows made up for this test."""

import corpus_pipeline
from test_corpus_operators import prose




def test_stages_drop_copies_and_toxic_texts_and_pack_the_rest(spark, tmp_path):
    shared = prose(7, 40)
    texts = [prose(1, 90), prose(1, 90), "You are an idiot and a moron, you scum.", "é" + shared, prose(4, 70) + " ©" + shared, None]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, 1, 0), (2, 0, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {0, 3, 4, 5}
    cut = corpus_pipeline.cut_repeated_passages(spark, docs.where("doc_id > 2"), str(tmp_path))
    kept = {r.doc_id: r.text for r in cut.collect()}
    assert cut.columns == docs.columns and kept == {3: texts[3], 4: prose(4, 70) + " ", 5: None}


def test_documents_without_an_id_of_their_own_are_kept(spark, tmp_path):
    shared = prose(7, 40)
    rows = [
        (None, prose(1, 90)), (None, prose(1, 90)), (None, prose(2, 90)), (5, prose(3, 90)), (5, f"{prose(4, 90)}#{shared}"),
        (6, prose(2, 90)), (7, f"{prose(8, 90)}|{shared}"), (None, f"{prose(9, 90)}+{shared}"),
    ]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long").repartition(3)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, str(tmp_path))
    found = {(r.doc_id, r.text) for r in kept.collect()}
    assert kept.count() == 6 and found == {rows[0], *rows[3:]}
    cut = {(r.doc_id, r.text) for r in corpus_pipeline.cut_repeated_passages(spark, kept, str(tmp_path)).collect()}
    assert cut == {rows[0], rows[3], (5, f"{prose(4, 90)}#"), rows[5], rows[6], (None, f"{prose(9, 90)}+")}
