"""Organisation feeds as small files made up for the test: odd texts come back unchanged."""

import io
import zipfile
from xml.sax.saxutils import escape

from scorecard.plans.organisation_feeds import OrganisationFeeds, load_organisation, with_list_sizes

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(sheet, rows):
    """A workbook with one sheet; None leaves a cell out."""
    cell = lambda r, c, v: f'<c r="{chr(65 + c)}{r}" t="inlineStr"><is><t xml:space="preserve">{escape(v)}</t></is></c>'
    body = "".join(
        f'<row r="{r}">{"".join(cell(r, c, v) for c, v in enumerate(row) if v is not None)}</row>' for r, row in enumerate(rows, 1)
    )
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {MAIN} xmlns:r="{REL}"><sheets><sheet name="{sheet}" r:id="r1"/></sheets></workbook>')
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="r1" Target="worksheets/s.xml"/></Relationships>',
        )
        z.writestr("xl/worksheets/s.xml", f"<worksheet {MAIN}><sheetData>{body}</sheetData></worksheet>")
    return out.getvalue()


def test_feeds_with_repeated_headers(spark, tmp_path):
    name = ' "Le, Port"\n 007'
    networks = [["Code", "Name", "Code", "Code", "Code", "Name"], ["N1", name, "20200101", None, "S1", ""], ["N2", "shut", "20200101", "20210101", "S1", None]]
    members = [["Code", "Name", "Code", "From", "To"], ["P1", "one_x000D_", "N1", "20200101", None], ["P1", "one_x000D_", "N1", "20200101", None]]
    with zipfile.ZipFile(tmp_path / "books.zip", "w") as z:
        z.writestr("a/networks.xlsx", workbook("networks", networks))
        z.writestr("b/members.xlsx", workbook("memberships", members))
    (tmp_path / "areas").mkdir()
    (tmp_path / "areas" / "a.csv").write_text('Code,Name,Code,Name,Code,Name\nS1,"",A1,"a ""b"", c\nd",R1,\n')
    (tmp_path / "sizes").mkdir()
    (tmp_path / "sizes" / "a.csv").write_text("x,Code,Code\n1,P1,0012\n1,P1,7\n")
    feeds = OrganisationFeeds(
        str(tmp_path / "*.zip"), str(tmp_path / "areas"), str(tmp_path / "sizes"), sizes_at={1: "practice_cd", 2: "patients"}
    )
    rows = with_list_sizes(*load_organisation(spark, feeds, 20230430, str(tmp_path / "tables"))).collect()
    shared = (20200101, "R1", None, "A1", 'a "b", c\nd', "S1", "", "N1", name, "P1", "one\r")
    assert sorted(map(tuple, rows)) == sorted([(*shared, 12), (*shared, 7)] * 2)
