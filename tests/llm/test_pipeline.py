"""All stages from documents to tokens, and a run that goes on where another one stopped."""

import corpus_pipeline
import pytest


def test_a_stopped_run_goes_on_with_the_next_stage(spark, sf001, tmp_path, monkeypatch):
    calls = []

    def watched(name, stage, fails=False):
        def step(spark, docs, tables_dir):
            calls.append(name)
            if fails:
                raise RuntimeError("stopped for the test")
            return stage(spark, docs, tables_dir)

        return name, step

    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(name, stage, number == 2) for number, (name, stage) in enumerate(stages)])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, sf001, str(tmp_path / "run"))
    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(*stage) for stage in stages])
    tokens = corpus_pipeline.run(spark, sf001, str(tmp_path / "run"))
    names = [name for name, _ in stages]
    assert calls == names[:3] + names[2:]

    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    kept = [spark.read.parquet(str(tmp_path / f"run/stage-{number}/*")) for number in range(4)]
    counts = [documents.count(), *(docs.count() for docs in kept)]
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0
    assert all(docs.columns == documents.columns for docs in kept)
    ids = {row["doc_id"] for row in kept[-1].select("doc_id").collect()}
    assert {row["doc_id"] for row in tokens.select("doc_id").collect()} == ids
