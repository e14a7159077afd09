"""Reading real landed files by path agrees with the line-table readers."""

from __future__ import annotations

import gzip
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from revlens.sources.tables import load
from revlens.sources.tsv import read_review_files
from tests.compare import duck, rows


@pytest.fixture(scope="module")
def landed_files(mid_dir):
    con = duck(mid_dir)
    folder = tempfile.mkdtemp(prefix="revlens-files-")
    for (fid,) in con.execute("SELECT DISTINCT file_id FROM deliveries WHERE NOT loaded ORDER BY file_id").fetchall():
        lines = [r[0] for r in con.execute("SELECT line FROM review_lines WHERE file_id = ? ORDER BY line_no", [fid]).fetchall()]
        with open(os.path.join(folder, f"{fid}.tsv"), "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
    return folder


def read(spark, paths, skip_long=False):
    return read_review_files(spark, paths, skip_long).withColumn("file_id", F.regexp_extract("path", r"(\d+)\.tsv", 1).cast("long"))


def test_plan_does_not_grow_with_the_number_of_files(spark, landed_files):
    paths = [os.path.join(landed_files, name) for name in sorted(os.listdir(landed_files))]

    def size(some):
        return read(spark, some)._jdf.queryExecution().sparkPlan().treeString().count("\n")

    assert len(paths) > 1 and size(paths) == size(paths[:1])


def test_quoted_fields(spark, tmp_path):
    # Made-up lines: quoted fields with tabs, a quote never closed, line ends of three kinds, another column order.
    (tmp_path / "1.tsv").write_bytes(b'review_id\tproduct_title\tstar_rating\r\nR1\t"one\ttwo"\t"5"\r\n  \t\nR2\ta "b" c\t4\textra\r'
                                     b'\tNA\t\n"R4"\t"open\t3\nR5\n')
    (tmp_path / "2.tsv").write_bytes(b'other\tstar_rating\treview_id\nx\t1\tR6')
    (tmp_path / "3.tsv").write_bytes(b"review_id\n")
    (tmp_path / "4.tsv").write_bytes(b"")

    def found(skip_long):
        return {(r.file_id, r.review_id, r.product_title, r.star_rating) for r in read(spark, str(tmp_path), skip_long).collect()}

    long = {(1, "R2", 'a "b" c', "4")}
    assert found(False) == long | {(1, "R1", "one\ttwo", "5"), (1, None, "NA", None), (1, "R4", "open\t3", None), (1, "R5", None, None),
                                   (2, "R6", None, "1")}
    assert found(True) == found(False) - long
