import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from marketlake.llm import line_quality
from marketlake.llm.tokens import tokenizer_path
from tables import read


def test_every_stage_takes_effect(spark):
    docs = read(spark, "sf0.01", "documents")
    folder = docs.inputFiles()[0].rsplit("/", 1)[0]
    texts = {r.doc_id: r.text for r in docs.collect()}
    marks = {r.doc_id: r.quality for r in read(spark, "sf0.01", "labels").collect()}
    kept, result = [set(texts)], docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, result, folder)
        assert result.columns == docs.columns
        kept.append({r.doc_id for r in result.select("doc_id").collect()})
        assert kept[-1] < kept[-2]
    assert not [i for i in kept[0] - kept[1] if marks.get(i) == 1]
    assert len({texts[i] for i in kept[2]}) == len(kept[2])
    sequences = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in sequences} == kept[3]
    tokenizer = Tokenizer.from_file(tokenizer_path())
    some = min(kept[3])
    mine = sorted((r.start, bytes(r.ids)) for r in sequences if r.doc_id == some)
    ids = np.frombuffer(b"".join(part for _, part in mine), "<u4").tolist()
    assert ids == tokenizer.encode(texts[some], add_special_tokens=False).ids + [0]


def test_stages_take_odd_rows(spark, scratch):
    rows = [(1, None, "a", 5), (2, "", None, None), (3, "Some words that make a plain sentence.", "b", 1),
            (4, "Some words that make a plain sentence.", "b", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string, copy int")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()} == {1, 3}
    assert line_quality.ACCEPT_SCORE < 0.5
