"""Raw manifests and workbooks, written by the test with made-up rows."""

import datetime as dt
import io
import re
import zipfile
from xml.sax.saxutils import escape

from pyspark.sql import functions as F

from reelhist import jobs
from reelhist.sources.workbooks import  decode_workbooks, read_workbook

SPACE = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
URL = "https://www.tube.example/watch?v="
HEAD = ["Url", "Social", "Likes", "Unused", "Comments", "Views", "ER", "Text", "Date"]


def workbook(rows, shared=False):
    """A workbook whose first sheet is stored second; None leaves a cell out."""
    strings, lines = [], []
    for r, row in enumerate(rows, 1):
        cells = ""
        for letter, value in zip("ABCDEFGHIJ", row):
            if isinstance(value, str) and shared:
                strings.append(value)
                cells += f'<c r="{letter}{r}" t="s"><v>{len(strings) - 1}</v></c>'
            elif isinstance(value, str):
                half = len(value) // 2
                runs = "".join(f"<r><t>{escape(part)}</t></r>" for part in (value[:half], value[half:]))
                cells += f'<c r="{letter}{r}" t="inlineStr"><is>{runs}</is></c>'
            elif value is not None:
                cells += f'<c r="{letter}{r}"><v>{value}</v></c>'
        lines.append(f'<row r="{r}">{cells}</row>')
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {SPACE} xmlns:r="{REL}"><sheets><sheet name="Posts" r:id="b"/>'
                                      '<sheet name="About" r:id="a"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships><Relationship Id="a" Target="worksheets/sheet1.xml"/>'
                                                 '<Relationship Id="b" Target="worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {SPACE}><sheetData/></worksheet>")
        z.writestr("xl/worksheets/sheet2.xml", f"<worksheet {SPACE}><sheetData>{''.join(lines)}</sheetData></worksheet>")
        if shared:
            z.writestr("xl/sharedStrings.xml", f"<sst {SPACE}>" + "".join(f"<si><t>{escape(s)}</t></si>" for s in strings) + "</sst>")
    return out.getvalue()


def test_cells_of_every_kind():
    row = [URL + "v1", "tube", 3, None, "x", 100, 0.5, "[Fox & bear] one", 45272.5]
    expected = {"sheet_row": 2, "url": URL + "v1", "social": "tube", "likes": 3, "unused": None, "comments": None,
                "views": 100, "er": 0.5, "text": "[Fox & bear] one", "date": "2023-12-12 12:00:00"}
    assert list(read_workbook(workbook([HEAD, row]))) == [expected]
    assert list(read_workbook(workbook([["Extra", *HEAD], [1, *row]], shared=True))) == [expected]


def without(content, *patterns):
    """The workbook with some text taken out of its sheets."""
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(content)) as old, zipfile.ZipFile(out, "w") as new:
        for name in old.namelist():
            text = old.read(name).decode()
            for pattern in patterns if "sheet" in name else ():
                text = re.sub(pattern, "", text)
            new.writestr(name, text)
    return out.getvalue()


def test_cells_and_rows_without_references():
    rows = [HEAD, [URL + "v1", "tube", 3, 0, 1, 100], [URL + "v2", "", 4, 0, 1, 200]]
    whole = list(read_workbook(workbook(rows)))
    assert [(r["sheet_row"], r["url"], r["views"]) for r in whole] == [(2, URL + "v1", 100), (3, URL + "v2", 200)]
    assert list(read_workbook(without(workbook(rows), ' r="[A-Z]*[0-9]+"'))) == whole
    # Only the first cell of a row says where it stands.
    assert list(read_workbook(without(workbook(rows), ' r="[B-Z][0-9]+"'))) == whole
    empty = without(workbook(rows), "<is><r><t></t></r><r><t></t></r></is>")
    assert [r["social"] for r in read_workbook(empty)] == ["tube", None]


def test_a_file_that_breaks_the_reader_is_reported(spark):
    """Made-up damage: the sheet's part is missing, a shared string is out of range, a reference is no cell."""
    good = workbook([HEAD, [URL + "v1"]])
    bad = [good.replace(b"sheet2.xml", b"sheet9.xml"), without(workbook([HEAD, [URL + "v1"]], shared=True), "<v>0</v>"),
           workbook([HEAD, [URL + "v1"]]).replace(b'r="1"', b'r="x"')]
    files = spark.createDataFrame([(str(i), c) for i, c in enumerate([good, *bad])], "path string, content binary")
    got = decode_workbooks(files).collect()
    assert [r.url for r in got if r.path == "0"] == [URL + "v1"]
    assert {r.path for r in got} <= {"0", "1", "2", "3"} and any(r.unreadable for r in got)


def test_unreadable_and_empty_workbooks(spark):
    whole = workbook([HEAD, [URL + "v1"]])
    files = [("whole", whole), ("cut", whole[:200]), ("page", b"<html>504</html>"), ("none", b""), ("headers", workbook([HEAD]))]
    got = decode_workbooks(spark.createDataFrame(files, "path string, content binary")).collect()
    assert {(r.path, r.sheet_row, r.unreadable) for r in got} == {
        ("whole", 2, False), ("cut", None, True), ("page", None, True), ("none", None, True)}


def test_folder_becomes_tagged_history(spark, tmp_path):
    def video(name, views, title):
        return [URL + name, "tube", 1, None, 0, views, 0.1, f"[{title}] text", "2024-01-01 00:00:00"]

    line = "u;OK;./data/{0}.xlsx;n;t;{1};\r\n"
    files = [("./manifests/20240102-1000_00.csv", 2, (line.format("a", "A") + line.format("broken", "B")).encode()),
             ("./manifests/20240104-1000_00.csv", 4, (line.format("b", "A") + line.format("lost", "B")).encode()),
             ("./ref/vocabulary.csv", 1, b"\xef\xbb\xbfkey;project;channel\r\nfox;Fox;any\r\n"),
             ("./data\\a.xlsx", 2, workbook([HEAD, video("v1", 10, "Red fox"), video("v2", 5, "Day")])),
             ("./data\\b.xlsx", 4, workbook([HEAD, video("v1", 30, "Red fox")], shared=True)), ("./data\\broken.xlsx", 2, b"")]
    table = spark.createDataFrame([(p, dt.datetime(2024, 1, day, 10), c) for p, day, c in files],
                                  "path string, modified timestamp_ntz, content binary")
    table.write.parquet(f"{tmp_path}/collector_files.parquet")
    got = jobs.load_collector_folder(spark, str(tmp_path)).collect()
    assert {(r.yt_reel_id, r.data_date.day, r.views, r.views_delta, r.removed, r.reel_name, r.cartoon) for r in got} == {
        ("v1", 2, 10, 10, 0, "Red fox", "Fox"), ("v2", 2, 5, 5, 0, "Day", "none"), ("v1", 4, 30, 20, 0, "Red fox", "Fox"),
        ("v2", 4, 5, 0, 1, "Day", "none")}

    store = jobs.ParquetStore(spark, f"{tmp_path}/store")
    raw = table.withColumn("path", F.translate("path", "\\", "/"))
    problems = {(r.path, r.problem) for r in jobs._load_folder(store, raw).collect()}
    assert problems == {("./data/broken.xlsx", "unreadable file"), ("./data/lost.xlsx", "missing file")}
    assert store.membership().count() == 2
    before = store.log_rows()
    jobs._load_folder(store, raw)
    assert store.log_rows() == before
