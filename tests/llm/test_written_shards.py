"""Resharding writes the shards that change."""

from __future__ import annotations

from eventpanel.llm import queries


def test_changed_shards_are_written_with_whole_documents(spark, tmp_path, monkeypatch):
    documents = spark.createDataFrame([(k, f"text {k}", f"s{k % 3}") for k in range(200)], "doc_id long, text string, source string")
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(queries, "new_run_dir", lambda *_: str(tmp_path / "run"))
    placed = {r.doc_id: r for r in queries.shard_by_bytes(spark, str(tmp_path)).collect()}
    written = spark.read.parquet(str(tmp_path / "run" / "shards")).collect()
    changed = {s for r in placed.values() if r.shard != r.old_shard for s in (r.shard, r.old_shard)}
    assert {(r.doc_id, r.text, r.shard) for r in written} == {(k, f"text {k}", r.shard) for k, r in placed.items() if r.shard in changed}
