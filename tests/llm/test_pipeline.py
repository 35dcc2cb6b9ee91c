import pytest

import corpus_pipeline


@pytest.mark.parametrize("rows", ["odd", "empty"])
def test_stages_accept_odd_and_empty_tables(spark, request, small, rows):
    docs = request.getfixturevalue(rows)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small)
        assert kept.columns == docs.columns
        assert kept.count() <= docs.count()
    assert {"ids", "sequence_id", "offset"} <= set(corpus_pipeline.STAGES[-1][1](spark, docs, small).columns)


def test_run_keeps_most_documents_once(spark, small):
    kept = corpus_pipeline.run(spark, small).select("doc_id").distinct().count()
    documents = spark.read.parquet(f"{small}/documents.parquet").count()
    assert 0.5 * documents < kept < documents


def test_one_of_each_group_of_copies_stays(spark, odd, small):
    kept = corpus_pipeline.keep_one_of_near_copies(spark, odd, small).collect()
    texts = [r["text"] for r in kept]
    assert len(set(texts)) == len(texts)  # made-up copies went, others stayed
    assert {None, 9} <= {r["doc_id"] for r in kept}


#: Made up for the test: texts in languages that the test documents don't declare.
FOREIGN = [
    "Каждое утро старый рыбак выходил к морю и долго смотрел на серые волны, прежде чем отвязать лодку и отправиться за уловом.",
    "每天早晨老渔夫走到海边看着灰色的波浪然后解开小船出海捕鱼他的妻子留在家里为孩子们做面包",
    "Joka aamu vanha kalastaja käveli meren rantaan ja katseli pitkään harmaita aaltoja ennen kuin irrotti veneensä ja lähti kalaan.",
    "Każdego ranka stary rybak schodził nad morze i długo patrzył na szare fale, zanim odwiązał łódź i wypłynął na połów.",
]


def test_only_documents_in_declared_languages_stay(spark, medium):
    documents = spark.read.parquet(f"{medium}/documents.parquet").where("size(split(text, ' ')) >= 50").select("doc_id", "text", "lang")
    foreign = [(-1 - i, " ".join([text] * 4), lang) for i, (text, lang) in enumerate((t, x) for t in FOREIGN for x in ("en", None))]
    both = documents.unionByName(spark.createDataFrame(foreign, documents.schema))
    kept = {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, both, medium).select("doc_id").collect()}
    assert kept == {r["doc_id"] for r in documents.select("doc_id").collect()}
