"""Tests for path resolution against Spark's Hadoop file systems."""

from sales_margin.session import using_settings
from sales_margin.sources.files import qualify_path


def test_path_without_scheme_resolves_to_default_filesystem(spark, folder):
    viewfs_settings = {
        "fs.defaultFS": "viewfs://shared/",
        "fs.viewfs.mounttable.shared.link./scratch": f"file://{folder}",
    }
    assert qualify_path(spark, "/scratch/a b") == "file:/scratch/a b"
    with using_settings(spark, viewfs_settings):
        assert qualify_path(spark, "/scratch/a b") == "viewfs://shared/scratch/a b"
        assert qualify_path(spark, "file:///scratch/a b") == "file:/scratch/a b"
