"""Workbooks built by hand, with the odd things that real ones hold."""

import io
import zipfile

import pytest

from parcelwise.operators import clean
from parcelwise.sources.workbooks import column_number, read_workbooks

RELATIONS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def workbook(rows: str, texts: str = "", first_part: str = "sheet1") -> bytes:
    """A made-up workbook whose first tab is stored in ``first_part``; a second tab holds a note."""
    other = "sheet2" if first_part == "sheet1" else "sheet1"

    def links(*targets):
        items = "".join(f'<Relationship Id="r{k}" Type="{RELATIONS}/{kind}" Target="{t}"/>' for k, (kind, t) in enumerate(targets))
        return f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{items}</Relationships>'

    parts = {
        "_rels/.rels": links(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook {MAIN} xmlns:r="{RELATIONS}"><sheets><sheet name="P" sheetId="7" r:id="r0"/>'
        '<sheet name="N" sheetId="1" r:id="r1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": links(
            ("worksheet", f"worksheets/{first_part}.xml"), ("worksheet", f"/xl/worksheets/{other}.xml"), ("sharedStrings", "sharedStrings.xml")
        ),
        f"xl/worksheets/{first_part}.xml": f"<worksheet {MAIN}><sheetData>{rows}</sheetData></worksheet>",
        f"xl/worksheets/{other}.xml": f'<worksheet {MAIN}><sheetData><row r="1"><c r="A1"><v>99</v></c></row></sheetData></worksheet>',
        "xl/sharedStrings.xml": f"<sst {MAIN}>{texts}</sst>",
    }
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return out.getvalue()


@pytest.fixture
def read(spark, tmp_path):
    def run(books):
        rows, refused = read_workbooks(spark.createDataFrame(books, "file string, content binary"), str(tmp_path))
        return {(r.file, r.row_no): r.cells for r in rows.collect()}, {r.file: r.reason for r in refused.collect()}

    return run


def test_cells_texts_and_gaps(read):
    texts = (
        '<si><t xml:space="preserve"> two  spaces </t></si>'
        "<si><r><t>in </t></r><r><rPr><b/></rPr><t>pieces</t></r><rPh sb='0' eb='1'><t>aid</t></rPh></si><si><t/></si>"
    )
    rows = (
        '<row r="2"><c r="B2" t="s"><v>0</v></c><c r="D2" t="s"><v>1</v></c><c r="F2"/></row>'
        '<row r="4"><c r="A4"><v>42793</v></c><c t="inlineStr"><is><t>é\n–</t></is></c><c t="s"><v>2</v></c></row>'
        '<row><c t="b"><v>1</v></c><c t="str"><f>A4</f><v>a_x000B_b</v></c></row><row r="9"><c r="A9" s="3"/></row>'
    )
    found, refused = read([("a.XLSX", workbook(rows, texts, "sheet2"))])
    assert refused == {}
    assert found == {
        ("a.XLSX", 1): [None] * 4,
        ("a.XLSX", 2): [None, " two  spaces ", None, "in pieces"],
        ("a.XLSX", 3): [None] * 4,
        ("a.XLSX", 4): ["42793", "é\n–", "", None],
        ("a.XLSX", 5): ["1", "a\x0bb", None, None],
    }


def test_texts_belong_to_their_own_workbook(read):
    row = '<row r="1"><c r="A1" t="s"><v>0</v></c></row>'
    found, _ = read([(f"{t}.xlsx", workbook(row, f"<si><t>{t}</t></si>")) for t in "ab"])
    assert found == {("a.xlsx", 1): ["a"], ("b.xlsx", 1): ["b"]}


def test_refused_files_give_no_rows(read):
    good = workbook('<row r="1"><c r="A1"><v>1</v></c></row>')
    late = workbook('<row r="1"><c r="A1"><v>1</v></c></row><row r="2"><c r="A2"><v>2</v></c>')
    twice = workbook('<row r="1"><c r="A1"><v>1</v></c><c r="A1"><v>2</v></c></row>')
    books = [("cut.xlsx", good[: len(good) // 2]), ("old.xls", good), ("late.xlsx", late), ("twice.xlsx", twice), ("none.xlsx", None)]
    found, refused = read([*books, ("good.xlsx", good), ("empty.xlsx", workbook(""))])
    assert found == {("good.xlsx", 1): ["1"]}
    assert set(refused) == {file for file, _ in books} and all(refused.values())
    assert refused["old.xls"] == "not an .xlsx file"


def test_no_workbooks(read):
    assert read([]) == ({}, {})


def test_column_numbers():
    assert [column_number(r) for r in ("A1", "Z20", "AA3", "XFD1048576")] == [1, 26, 27, 16384]


def test_rows_can_be_cleaned(spark, tmp_path):
    header = ["Permit Id", "Geo Code", "Issued Date", "Property Address", "Type Of Work", "Description", "Property City"]
    permit = ["P-1", "04-12345678901-0000", "42793", "1 oak st", "New Construction", "duplex", "RIVERTON"]
    rows = "".join(
        f'<row r="{n}">' + "".join(f'<c t="inlineStr"><is><t>{v}</t></is></c>' for v in values) + "</row>"
        for n, values in enumerate((header, permit), 1)
    )
    books = spark.createDataFrame([("county_2017_01.xlsx", workbook(rows))], "file string, content binary")
    sheet_rows, _ = read_workbooks(books, str(tmp_path))
    (got,) = clean.clean_county(sheet_rows).collect()
    assert (got.year, got.permit_number, got.dwellings, str(got.permit_issued_date)) == (2017, "P-1", 2, "2017-02-27")
