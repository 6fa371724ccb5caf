"""Only tables that are small in rows and in bytes are broadcast."""

from pyspark.sql import functions as F

from ridewire.llm import repeated_passages, small_tables


def _is_broadcast(table):
    return "Hint" in table._jdf.queryExecution().logical().toString()


def test_few_rows_with_long_lists_are_not_broadcast(spark):
    table = spark.range(10).select("id", F.sequence(F.lit(1), F.lit(100)).alias("spans"))
    assert _is_broadcast(small_tables.broadcast_if_small(table, F.size("spans") * 32))
    assert not _is_broadcast(small_tables.broadcast_if_small(table, F.size("spans") * 100_000))
    assert _is_broadcast(small_tables.broadcast_if_small(table.limit(0), F.size("spans")))


def test_passages_are_removed_alike_without_broadcast(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"{i} the same long passage in every text {i}") for i in range(9)], "doc_id long, text string")
    monkeypatch.setattr(small_tables, "MAX_BROADCAST_BYTES", 0)
    marked = []
    monkeypatch.setattr(small_tables.F, "broadcast", lambda table: marked.append(table) or table)
    got = repeated_passages.remove_repeated_passages(docs, 24).collect()
    assert not marked and sorted((r.doc_id, bytes(r.kept)) for r in got) == [(i, f"{i}{i}".encode()) for i in range(9)]
