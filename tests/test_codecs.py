"""Workbook codec, sales date parsing, mail routing and CSV chunking on small made-up inputs."""

import datetime as dt
import glob
import io
import os
import zipfile

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from contactflow.functions.dates import parse_sale_time
from contactflow.operators import mail as M
from contactflow.sources import xlsx
from contactflow.sources.csv_files import export_csv

MAIN = xlsx.MAIN_NS


def hand_written_workbook() -> bytes:
    """A workbook as a spreadsheet application writes it: shared strings, a rich-text run,
    sparse cells, a date-styled serial, a boolean and a second sheet that must be ignored."""
    shared = (f'<sst xmlns="{MAIN}" count="4"><si><t>telenum</t></si><si><t>nombre</t></si>'
              '<si><r><t>Jo</t></r><r><t xml:space="preserve">sé </t></r></si><si><t>fecha</t></si></sst>')
    sheet1 = (f'<worksheet xmlns="{MAIN}"><sheetData>'
              '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="D1" t="s"><v>3</v></c></row>'
              '<row r="2"><c r="A2"><v>3001234567</v></c><c r="B2" t="s"><v>2</v></c><c r="D2" s="1"><v>45566.75</v></c></row>'
              '<row r="4"><c r="B4" t="inlineStr"><is><t>_x0007_bell</t></is></c><c r="D4" t="b"><v>1</v></c></row>'
              '<row r="5"><c r="A5"/></row>'
              '</sheetData></worksheet>')
    styles = (f'<styleSheet xmlns="{MAIN}"><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="22"/></cellXfs>'
              '</styleSheet>')
    workbook = (f'<workbook xmlns="{MAIN}" xmlns:r="{xlsx.REL_NS}"><sheets>'
                '<sheet name="Datos" sheetId="7" r:id="rId9"/><sheet name="Otra" sheetId="1" r:id="rId1"/>'
                '</sheets></workbook>')
    rels = (f'<Relationships xmlns="{xlsx.PKG_REL_NS}">'
            '<Relationship Id="rId1" Type="ws" Target="worksheets/sheet1.xml"/>'
            '<Relationship Id="rId9" Type="ws" Target="worksheets/sheet9.xml"/></Relationships>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.xml", workbook)
        zf.writestr("xl/_rels/workbook.xml.rels", rels)
        zf.writestr("xl/sharedStrings.xml", shared)
        zf.writestr("xl/styles.xml", styles)
        zf.writestr("xl/worksheets/sheet9.xml", sheet1)
        zf.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{MAIN}"><sheetData/></worksheet>')
    return buf.getvalue()


def test_reads_hand_written_workbook():
    rows = list(xlsx.iter_sheet(hand_written_workbook()))
    assert rows == [
        (1, {0: "telenum", 1: "nombre", 3: "fecha"}),
        (2, {0: "3001234567", 1: "José ", 3: "2024-10-01 18:00:00"}),
        (4, {1: "\x07bell", 3: "TRUE"}),
    ]


texts = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.one_of(st.none(), texts), min_size=3, max_size=3), min_size=1, max_size=20))
def test_write_then_read_round_trips_text(tmp_path_factory, rows):
    path = os.path.join(tmp_path_factory.mktemp("wb"), "t.xlsx")
    xlsx.write_workbook(path, ["a", "b", "c"], rows)
    with open(path, "rb") as fh:
        back = {r: cells for r, cells in xlsx.iter_sheet(fh.read())}
    for i, row in enumerate(rows, start=2):
        want = {j: v for j, v in enumerate(row) if v is not None}
        assert back.get(i, {}) == want


def test_numbers_and_dates_written_as_cells(tmp_path):
    path = str(tmp_path / "n.xlsx")
    xlsx.write_workbook(path, ["n", "d", "f"], [[3001234567, dt.date(2026, 11, 25), 2.5]])
    with open(path, "rb") as fh:
        rows = dict(xlsx.iter_sheet(fh.read()))
    assert rows[2] == {0: "3001234567", 1: "2026-11-25", 2: "2.5"}


def test_sale_date_cells(spark):
    df = spark.createDataFrame([("45566",), ("45566.75",), ("",), (None,), ("2026-11-03 15:28:00",)], "c string")
    got = [r.t for r in df.select(parse_sale_time(F.col("c")).alias("t")).collect()]
    assert got == [dt.datetime(2024, 10, 1), dt.datetime(2024, 10, 1, 18), None, None, dt.datetime(2026, 11, 3, 15, 28)]
    bad = spark.createDataFrame([("soon",)], "c string").select(parse_sale_time(F.col("c")))
    try:
        bad.collect()
        raise AssertionError("expected an error")
    except Exception as err:  # the Spark error wraps the raised message
        assert "unreadable sale date" in str(err)


def test_sender_on_both_campaigns(spark):
    # Made-up addresses.
    routes = spark.createDataFrame([("HOGAR", " Ana@X.test ; bob@x.test;"), ("MOVIL", "ana@x.test;;")],
                                   "campaign string, senders string")
    messages = spark.createDataFrame(
        [(1, dt.datetime(2026, 11, 25, 9), "ANA@x.test", [("r.XLSX", 1), ("r.pdf", 2)]),
         (2, dt.datetime(2026, 11, 25, 10), "ana@x.test.co", [("s.xlsx", 1)]),
         (3, dt.datetime(2026, 11, 24, 10), "ana@x.test", [("t.xlsx", 1)])],
        "message_id long, received_ts timestamp_ntz, sender string, "
        "attachments array<struct<file_name string, size_bytes long>>")
    kept = M.kept_attachments(M.route(messages, routes, "2026-11-25")).collect()
    assert sorted((r.campaign, r.saved_name, r.seq) for r in kept) == [("HOGAR", "r_1.XLSX", 1), ("MOVIL", "r_2.XLSX", 2)]


def test_csv_chunks_have_headers(spark, tmp_path):
    df = spark.createDataFrame([(i, 1234.5 if i % 2 else None) for i in range(25)], "id int, v double").coalesce(1)
    from contactflow.sources.csv_files import two_decimals
    dest = str(tmp_path / "c")
    export_csv(df.select("id", two_decimals(F.col("v")).alias("v")), dest, max_rows=10)
    files = sorted(glob.glob(os.path.join(dest, "*.csv")))
    assert len(files) == 3
    for f in files:
        with open(f, encoding="utf-8") as fh:
            lines = fh.read().splitlines()
        assert lines[0] == "id,v"
        assert all(line.endswith(",1234.50") or line.endswith(",") for line in lines[1:])


def test_original_headers_are_mapped(spark, tmp_path):
    from contactflow import settings as S
    from contactflow.sources.workbook import read_workbooks
    folder = str(tmp_path / "orig")
    os.makedirs(folder)
    headers = list(S.LEAD_HEADER_MAP)
    # A made-up customer under the workbook's original headers.
    row = ["3001234567" if h == "TeleNum" else ("Campaña X" if h == "NombreCampaña" else None) for h in headers]
    xlsx.write_workbook(os.path.join(folder, "orig.xlsx"), headers, [row])
    got = read_workbooks(spark, folder, S.LEAD_HEADERS, header_names=S.LEAD_HEADER_MAP).collect()
    assert len(got) == 1 and got[0].telenum == "3001234567" and got[0].nombrecampana == "Campaña X"
