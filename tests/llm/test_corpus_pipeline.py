import random

import corpus_pipeline
from corpus_rows import frame, odd_texts, prose


def junk(seed: int) -> str:
    return " ".join(random.Random(seed).choices(["BUY NOW!!!", "$$$", "click >>> here", "#1 #1", "WIN 100%"], k=40))


def near_copy(text: str) -> str:
    return text.rpartition(" ")[0] + " changed"


def test_stages(spark, tmp_path):
    good = [prose(i, 300) for i in range(120)]
    texts = [*good, *[junk(i) for i in range(60)], *good[:20], *map(near_copy, good[20:30]), *odd_texts()]
    docs = frame(spark, texts, langs=("en", None), sources=("a", "a", "b")).select("doc_id", "text", "lang", "source")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(not 120 < i <= 180)) for i in range(1, 211)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")

    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, str(tmp_path))
        if name != corpus_pipeline.STAGES[-1][0]:
            assert out.columns == docs.columns
        out.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        kept[name] = [r["doc_id"] for r in docs.select("doc_id").collect()]

    filtered, distinct, dissimilar, mixed, encoded = kept.values()
    assert not set(range(121, 181)) & set(filtered)
    assert set(range(1, 121)) <= set(filtered)
    assert set(range(181, 201)) <= set(distinct) and not set(range(1, 21)) & set(distinct)
    assert set(range(21, 31)) <= set(dissimilar) and not set(range(201, 211)) & set(dissimilar)
    assert set(mixed) <= set(dissimilar) and sorted(mixed) == sorted(encoded)
    assert docs.filter("not round_trip").count() == 0
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(encoded)


def test_rows_that_share_an_identifier(spark, tmp_path):
    one, other, unique = prose(1, 80), prose(2, 80), prose(3, 80)
    rows = [(5, one), (5, unique), (6, one), (None, other), (None, other), (None, prose(4, 80)), (7, near_copy(unique))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    distinct = corpus_pipeline.distinct_documents(spark, docs, "")
    texts = [one, other, prose(4, 80), unique, near_copy(unique)]
    assert sorted(r["text"] for r in distinct.collect()) == sorted(texts)
    assert {r["doc_id"] for r in distinct.filter(distinct["text"] == one).collect()} == {6}
    distinct.write.parquet(f"{tmp_path}/distinct")
    dissimilar = corpus_pipeline.dissimilar_documents(spark, spark.read.parquet(f"{tmp_path}/distinct"), "")
    assert sorted(r["text"] for r in dissimilar.collect()) == sorted(texts[:4])


def test_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    docs.write.parquet(f"{tmp_path}/a/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/a/labels.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/a").collect() == []
    frame(spark, [prose(i, 50) for i in range(9)]).select(*docs.columns).write.parquet(f"{tmp_path}/b/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/b/labels.parquet")
    assert corpus_pipeline.good_documents(spark, spark.read.parquet(f"{tmp_path}/b/documents.parquet"), f"{tmp_path}/b").count() == 9
