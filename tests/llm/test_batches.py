import ctypes
from types import SimpleNamespace

from foldspar.llm import batches


def test_map_batches_releases_unused_memory_after_processing(spark, monkeypatch):
    events = []

    def process_batches(_):
        yield {"id": [1]}
        events.append("work")

    mock_df = SimpleNamespace(sparkSession=spark, mapInArrow=lambda task, _: task)
    task = batches.map_batches(mock_df, process_batches, "id long")
    mock_pool = SimpleNamespace(release_unused=lambda: events.append("arrow"))
    monkeypatch.setattr(batches.pa, "default_memory_pool", lambda: mock_pool)
    monkeypatch.setattr(batches, "sys", SimpleNamespace(platform="linux"))
    monkeypatch.setattr(
        ctypes,
        "CDLL",
        lambda _: SimpleNamespace(malloc_trim=lambda _: events.append("malloc")),
    )
    assert [batch.to_pydict() for batch in task(iter(()))] == [{"id": [1]}]
    assert events == ["work", "arrow", "malloc"]
