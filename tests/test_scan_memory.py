"""Python workers must release the memory used to parse pages."""

import pyarrow as pa

from lapledger.functions import markup


def test_unused_memory_is_released_after_each_batch(spark, monkeypatch):
    calls = []

    class SpyMemoryPool:
        def release_unused(self):
            calls.append("release")

    def spy_scan(pages):
        calls.append("scan")
        return markup.scan_links(pages)

    scan_batch = markup._make_chunked_udf(spy_scan, pa.list_(pa.string())).func
    monkeypatch.setattr(pa, "default_memory_pool", SpyMemoryPool)
    for target in "xy":
        assert scan_batch(pa.array([f"<a href={target}>", None])).to_pylist() == [
            [target],
            [],
        ]
    assert calls == ["scan", "release", "scan", "release"]
