"""File audits against a byte-level reading of the same files in plain Python."""

from __future__ import annotations

import os
import re
import struct
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_root
from tradelake.plans import assets


def files(folder):
    path = os.path.join(data_root(), folder, "asset_files.parquet")
    return pq.read_table(path, columns=["path", "length", "content"]).to_pylist()


def pdf_check(f):
    c = f["content"]
    name = f["path"].split("/")[-1]
    if len(c) == 0:
        problem = "empty"
    elif not c.startswith(b"%PDF-"):
        problem = "not_pdf"
    elif not re.search(rb"%%EOF[ \r\n\t]*\Z", c):
        problem = "truncated"
    else:
        problem = None
    key = re.sub(r"(?i)_\d+\.pdf$", "", name) if re.search(r"(?i)_\d+\.pdf$", name) else re.sub(r"\.[^.]*$", "", name)
    return (f["path"], name, key, f["length"], problem is None, problem)


def image_check(f):
    c = f["content"]
    ext = f["path"].rsplit(".", 1)[-1].lower() if "." in f["path"] else None
    if c.startswith(b"\xff\xd8\xff"):
        fmt, valid = "jpeg", c.endswith(b"\xff\xd9")
    elif c.startswith(b"\x89PNG\r\n\x1a\n"):
        fmt, valid = "png", c.endswith(b"IEND\xaeB`\x82")
    elif c.startswith(b"GIF87a") or c.startswith(b"GIF89a"):
        fmt, valid = "gif", c.endswith(b";")
    elif c.startswith(b"BM"):
        fmt = "bmp"
        valid = len(c) >= 6 and struct.unpack("<I", c[2:6])[0] == f["length"]
    else:
        fmt, valid = None, False
    declared = "jpeg" if ext == "jpg" else ext
    return (f["path"], ext, fmt, valid, fmt is not None and fmt == declared)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audits_match_byte_checks(spark, folder):
    df = spark.read.parquet(os.path.join(data_root(), folder, "asset_files.parquet"))
    rows = files(folder)
    got_pdf = Counter(tuple(r) for r in assets.audit_pdf_assets(df).collect())
    want_pdf = Counter(pdf_check(f) for f in rows if f["path"].lower().endswith(".pdf"))
    assert got_pdf == want_pdf
    got_img = Counter(tuple(r) for r in assets.audit_image_assets(df).collect())
    want_img = Counter(image_check(f) for f in rows
                       if "." in f["path"] and f["path"].rsplit(".", 1)[-1].lower() in assets.IMAGE_EXTS)
    assert got_img == want_img
