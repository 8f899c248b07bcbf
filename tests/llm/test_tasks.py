"""Tests for caching across tasks in a Python worker."""

from featuretable.llm.tasks import release_memory, worker_cache


def test_worker_cache_is_evicted_when_unused_for_one_task():
    load = worker_cache(lambda name: [name])
    cached = load("tokenizer")
    for _ in range(3):
        release_memory()
        assert load("tokenizer") is cached
    release_memory()
    release_memory()
    assert load("tokenizer") is not cached
