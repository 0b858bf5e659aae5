"""The corpus pipeline's stages in order, each on what the one before it kept."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline


def test_stages_follow_each_other(spark, tmp_path):
    # Made-up documents: twenty different ones, noise, copies, near copies, and rows without text or id.
    plain = {i: " ".join(f"t{i}w{k}" for k in range(60)) for i in range(1, 21)}
    rows = [*plain.items(), (31, "# $ % ^ & *"), (32, None), (33, "same words again " * 30), (41, plain[1].replace(" ", "\n")),
            (42, plain[1]), (51, plain[2].replace("t2w30", "other")), (None, " ".join(f"nobody{k}" for k in range(60)))]
    docs = spark.createDataFrame([(i, t, f"s{(i or 0) % 3}", len(t or "")) for i, t in rows],
                                 "doc_id bigint, text string, source string, n_chars int")
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))

    stage, kept = docs, []
    for _, function in corpus_pipeline.STAGES[:-1]:
        stage = corpus_pipeline.stored(function(spark, stage, str(tmp_path)), "pipeline-test")
        assert stage.columns == docs.columns
        kept.append(Counter(r.doc_id for r in stage.select("doc_id").collect()))
    rules, copies, near, mixed = kept
    assert rules == Counter([*plain, 41, 42, 51, None])
    assert copies == Counter([*plain, 51, None])
    assert near == Counter([*plain, None]) or near == Counter([*(plain.keys() - {2}), 51, None])
    assert mixed.keys() <= near.keys() and max(mixed.values()) <= 2 and mixed.total() > near.total()

    packed = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    ends = packed[packed["start"] + packed["length"] == packed["doc_tokens"]]
    assert len(ends) == mixed.total() and set(ends["doc_id"].dropna()) <= set(near)
    assert packed.groupby("sequence_id")["length"].sum().max() <= 4096
