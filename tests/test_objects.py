"""The store of tagged files against a plain count, stored twice and with later files."""

import hashlib
import os
from collections import defaultdict

import pytest

from relwright.plans.objects import store_objects_once
from relwright.plans.tags import run_tag_index


def summary(index, contents):
    found = defaultdict(list)
    for r in index:
        found[contents[r.source_path]].append(r.source_path)
    return sorted((hashlib.sha256(c).hexdigest(), len(c), len(set(p)), len(p)) for c, p in found.items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables(spark, data_root, tmp_path, folder):
    base = os.path.join(data_root, folder)
    objects = spark.read.parquet(os.path.join(base, "tagged_objects.parquet"))
    want = summary(run_tag_index(spark, base).collect(), {r.path: bytes(r.content) for r in objects.collect()})
    for _ in range(2):  # storing the same again changes nothing
        assert sorted(map(tuple, store_objects_once(objects, str(tmp_path)).collect())) == want
    stored = spark.read.parquet(str(tmp_path / "contents")).collect()
    assert sorted(r.digest for r in stored) == [d for d, *_ in want]
    assert all(hashlib.sha256(r.content).hexdigest() == r.digest for r in stored)


def test_later_files(spark, tmp_path):
    """A later file with a known content adds entries only; one that claims a taken entry changes nothing."""
    kind = "path string, name string, content binary"
    first = spark.createDataFrame([("b", "x.txt #t", b"one"), ("c", "y.txt #t #u", b"one"), ("d", "no tag.txt", b"two")], kind)
    later = spark.createDataFrame([("a", "x.txt #t", b"new"), ("e", "z.txt #t", b"one"), ("f", "w.txt #u", b"")], kind)
    one, none = hashlib.sha256(b"one").hexdigest(), hashlib.sha256(b"").hexdigest()
    assert store_objects_once(first.limit(0), str(tmp_path)).count() == 0
    assert [tuple(r) for r in store_objects_once(first, str(tmp_path)).collect()] == [(one, 3, 2, 3)]
    assert {tuple(r) for r in store_objects_once(later, str(tmp_path)).collect()} == {(one, 3, 3, 4), (none, 0, 1, 1)}
    assert spark.read.parquet(str(tmp_path / "contents")).count() == 2
