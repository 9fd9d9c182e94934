"""The corpus pipeline from end to end over a few made-up documents."""

import random

import pyarrow as pa

import corpus_pipeline

WORDS = {"en": "the of and house river walk green stone under light over bread water".split(),
         "de": "der die und haus fluss gehen stein unter licht brot wasser nicht wald".split()}


def test_every_stage_takes_effect(spark, tmp_path):
    random.seed(9)

    def text(lang, lines=6):
        return "\n".join(" ".join(random.choices(WORDS[lang], k=14)) + f" {random.random()}." for _ in range(lines))

    rows = [(i, text(lang), lang) for i, lang in enumerate(["en", "de"] * 20)]
    item = " ".join(random.choices(WORDS["en"], k=40))
    first = rows[0][1].split("\n")[0]
    rows += [(100, "12 34 56", None), (101, f"{first}\n{text('en')}", "en"), (102, rows[2][1], "en"), (103, f"{text('en')}\n{item}", "en"), (104, None, None)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {row.doc_id: row for row in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(kept) == set(range(40)) | {101}
    assert first not in kept[101].text
    assert all(row.token_ids and row.decoded for row in kept.values())


def test_workers_get_few_documents_at_a_time(spark, tmp_path, monkeypatch):
    def batch_sizes(spark, docs, data_dir):
        return docs.coalesce(1).mapInArrow(lambda batches: (pa.record_batch({"rows": [batch.num_rows]}) for batch in batches), "rows bigint")

    spark.range(2500).selectExpr("id AS doc_id", "'a' AS text").coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("sizes", batch_sizes)])
    before = spark.conf.get(corpus_pipeline.BATCH_ROWS)
    assert sorted(row.rows for row in corpus_pipeline.run(spark, str(tmp_path)).collect()) == [500, 1000, 1000]
    assert spark.conf.get(corpus_pipeline.BATCH_ROWS) == before
