"""Sorting a real folder: listing, decoding, classifying and copying files."""

from __future__ import annotations

import io
import os
import zipfile

import pytest

from docsift.models import chat as CH
from docsift.plans import folder_triage as FT

W = "http://schemas.openxmlformats.org/wordprocessingml/2006/main"


def _docx(paragraphs):
    body = "".join(f"<w:p><w:r><w:t>{p}</w:t></w:r></w:p>" for p in paragraphs)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("word/document.xml",
                   f'<?xml version="1.0"?><w:document xmlns:w="{W}"><w:body>{body}</w:body></w:document>')
    return buf.getvalue()


def _write(folder, name, payload):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(payload)


@pytest.fixture()
def inbox(scratch):
    folder = os.path.join(scratch, "inbox")
    # Made-up documents in the plain payload formats, plus files folder mode skips.
    _write(folder, "lease.pdf", b"%PDF-stub\nThis lease contract binds tenant and landlord.\f")
    _write(folder, "scan.PDF", b"%PDF-stub\n \f\n")
    _write(folder, "broken.pdf", b"not a pdf")
    _write(folder, "cake.docx", _docx(["Recipe", "", "flour sugar oven"]))
    _write(folder, "old.doc", b"\xd0\xcf\x11\xe0 legacy")
    _write(folder, "photo.png", b"%IMG-stub\nreceipt")
    _write(folder, "README", b"no suffix")
    _write(folder, "sub/inner.pdf", b"%PDF-stub\ninside a subfolder")
    _write(folder, "k.v/deep.pdf", b"%PDF-stub\ninside a dotted subfolder")
    return folder


def _taxonomy(spark):
    return spark.createDataFrame(
        [(1, "contracts", "lease contract agreement"), (2, "personal_documents", "passport id"),
         (3, "Food", "recipe food"), (4, "others", "anything else")],
        "category_id long, category string, description string")


def test_sort_folder_with_lexicon_copies_accepted_files(spark, inbox, scratch):
    base = os.path.join(scratch, "sorted")
    lexicon = spark.createDataFrame([(1, "lease", 3), (1, "contract", 2), (3, "recipe", 2),
                                     (3, "flour", 1)], "category_id long, term string, weight int")
    rows = FT.sort_folder(spark, inbox, base, _taxonomy(spark), lexicon=lexicon).collect()
    got = {r["path"].rsplit("/", 1)[-1]: (r["status"], r["category"]) for r in rows}
    assert got == {"lease.pdf": ("ok", "contracts"), "scan.PDF": ("empty", "others"),
                   "broken.pdf": ("unreadable", None), "cake.docx": ("ok", "Food"),
                   "old.doc": ("unreadable", None)}
    assert sorted(os.listdir(base)) == ["Food", "contracts", "others", "personal_documents"]
    with open(os.path.join(base, "contracts", "lease.pdf"), "rb") as f:
        assert f.read().startswith(b"%PDF-stub\nThis lease")
    assert os.listdir(os.path.join(base, "Food")) == ["cake.docx"]
    assert os.listdir(os.path.join(base, "others")) == ["scan.PDF"]


def test_sort_folder_with_a_chat_model(spark, inbox, scratch):
    base = os.path.join(scratch, "sorted")
    rows = FT.sort_folder(spark, inbox, base, _taxonomy(spark),
                          client_factory=CH.KeywordChatModel).collect()
    got = {r["path"].rsplit("/", 1)[-1]: (r["status"], r["category_id"]) for r in rows}
    assert got["lease.pdf"] == ("ok", 1)
    assert got["cake.docx"] == ("ok", 3)
    assert got["broken.pdf"][0] == "unreadable"
    assert set(got) == {"lease.pdf", "scan.PDF", "broken.pdf", "cake.docx", "old.doc"}
    assert os.listdir(os.path.join(base, "contracts")) == ["lease.pdf"]


def test_sort_folder_needs_one_classifier(spark, inbox, scratch):
    with pytest.raises(ValueError):
        FT.sort_folder(spark, inbox, os.path.join(scratch, "s"), _taxonomy(spark))


def test_sort_paths_rejects_missing_and_unsupported_and_reads_images(spark, inbox, scratch):
    base = os.path.join(scratch, "sorted")
    lexicon = spark.createDataFrame([(1, "lease", 3), (3, "receipt", 1)],
                                    "category_id long, term string, weight int")
    lease, photo = os.path.join(inbox, "lease.pdf"), os.path.join(inbox, "photo.png")
    requests = spark.createDataFrame(
        [(1, lease), (2, lease), (3, os.path.join(inbox, "gone.pdf")), (4, None),
         (5, photo), (6, os.path.join(inbox, "README")), (7, os.path.join(inbox, "sub", "inner.pdf")),
         (8, " " + lease)], "request_id long, path string")
    rows = FT.sort_paths(spark, requests, base, _taxonomy(spark), lexicon=lexicon).collect()
    got = {r["request_id"]: (r["status"], r["category"]) for r in rows}
    assert got == {1: ("ok", "contracts"), 2: ("ok", "contracts"), 3: ("missing", None),
                   4: ("missing", None), 5: ("ok", "Food"), 6: ("unsupported", None),
                   7: ("ok", "others"), 8: ("missing", None)}
    assert os.listdir(os.path.join(base, "Food")) == ["photo.png"]


@pytest.mark.parametrize("limits, category", [({}, "contracts"), ({"max_pages": 1}, "Food"), ({"max_words": 1}, "Food")])
def test_sort_folder_classifies_only_text_within_the_limits(spark, scratch, limits, category):
    # A made-up file whose second page outweighs the first.
    _write(scratch, "inbox/menu.pdf", b"%PDF-stub\nrecipe \flease contract")
    lexicon = spark.createDataFrame([(1, "lease", 3), (3, "recipe", 2)], "category_id long, term string, weight int")
    rows = FT.sort_folder(spark, os.path.join(scratch, "inbox"), os.path.join(scratch, "sorted"), _taxonomy(spark),
                          lexicon=lexicon, **limits).collect()
    assert [r["category"] for r in rows] == [category]
