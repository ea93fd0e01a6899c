"""The whole pipeline on a folder of small made-up tables."""

import corpus_pipeline
from tests.llm.test_documents import prose


def test_each_stage_drops_what_it_should(spark, tmp_path):
    text = lambda s, n=80: " ".join(prose(s, n, 400))
    docs = [(i, text(i) + (" grobnak zulfidiot" if i % 5 == 0 else ""), "aa", i) for i in range(200)]
    item = " ".join(prose(12345, 40))
    docs += [(200, None, None, 0), (201, "12 34", None, 0), (202, text(1), "aa", 0), (203, text(900) + " " + item, "aa", 0),
             (204, text(901), "aa", 0), (204, text(902), "aa", 0), (205, text(903), "aa", 0), (205, text(903), "aa", 0),
             (None, text(904) + " " + item, "aa", 0), (206, text(905) + " " + item, "aa", 0), (206, text(906), "aa", 0)]
    folder = str(tmp_path)
    spark.createDataFrame(docs, "doc_id long, text string, lang string, value int").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(150)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, folder)
    kept = sorted(r.doc_id for r in packed.where("start = 0").select("doc_id").collect())
    assert kept == sorted([i for i in range(200) if i % 5] + [204, 204, 205, 206])
