"""A minimal Office Open XML spreadsheet codec for the first sheet of a workbook.

It runs inside Spark tasks (one workbook per call); encoding and decoding need only the
standard library, as a workbook is a zip of XML parts. Reading covers shared and inline strings, rich-text runs,
sparse cells, numbers, booleans, errors and date-styled numbers (rendered as ISO text);
writing produces inline strings, numbers and date cells. Characters XML cannot carry are
escaped as `_xHHHH_`, as spreadsheet applications do.
"""

from __future__ import annotations

import datetime as dt
import io
import math
import re
import zipfile
from decimal import Decimal, InvalidOperation
from collections.abc import Iterable, Iterator, Sequence
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
_M = "{%s}" % MAIN_NS

# Built-in number formats that display dates or times.
BUILTIN_DATE_FORMATS = set(range(14, 23)) | set(range(27, 37)) | set(range(45, 48)) | set(range(50, 59))
EPOCH = dt.datetime(1899, 12, 30)

_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")
_INVALID_XML = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]")
_REF = re.compile(r"([A-Z]+)(\d*)")


# ------------------------------------------------------------------------------ reading

def column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def column_letters(index: int) -> str:
    out = ""
    index += 1
    while index:
        index, rem = divmod(index - 1, 26)
        out = chr(65 + rem) + out
    return out


def unescape_text(text: str) -> str:
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), text) if "_x" in text else text


def _text_of(elem) -> str:
    """Concatenated <t> runs of a string item, skipping phonetic runs."""
    if elem is None:
        return ""
    parts = []
    for child in elem:
        if child.tag == _M + "t":
            parts.append(child.text or "")
        elif child.tag == _M + "r":
            t = child.find(_M + "t")
            if t is not None:
                parts.append(t.text or "")
    return unescape_text("".join(parts))


def _is_date_format(code: str) -> bool:
    stripped = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code).lower()
    return any(ch in stripped for ch in "ymdhs")


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    try:
        wb = ET.fromstring(zf.read("xl/workbook.xml"))
        sheet = wb.find(f"{_M}sheets/{_M}sheet")
        rid = sheet.get(f"{{{REL_NS}}}id")
        rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        for rel in rels:
            if rel.get("Id") == rid:
                target = rel.get("Target")
                return target.lstrip("/") if target.startswith("/") else "xl/" + target
    except KeyError:
        pass
    return "xl/worksheets/sheet1.xml"


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    try:
        fh = zf.open("xl/sharedStrings.xml")
    except KeyError:
        return []
    out = []
    with fh:
        for _, elem in ET.iterparse(fh, events=("end",)):
            if elem.tag == _M + "si":
                out.append(_text_of(elem))
                elem.clear()
    return out


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    try:
        styles = ET.fromstring(zf.read("xl/styles.xml"))
    except KeyError:
        return set()
    custom = {}
    fmts = styles.find(_M + "numFmts")
    if fmts is not None:
        for f in fmts:
            custom[int(f.get("numFmtId"))] = f.get("formatCode") or ""
    out = set()
    xfs = styles.find(_M + "cellXfs")
    if xfs is not None:
        for i, xf in enumerate(xfs):
            fid = int(xf.get("numFmtId", "0"))
            if fid in BUILTIN_DATE_FORMATS or (fid in custom and _is_date_format(custom[fid])):
                out.add(i)
    return out


def number_text(v: str) -> str:
    """A numeric cell as text: whole numbers without a fraction, others as stored."""
    try:
        exact = Decimal(v.strip())
    except InvalidOperation:
        return v
    if exact.is_finite() and abs(exact) < 10**30 and exact == exact.to_integral_value():
        return str(int(exact))
    return v


def serial_text(v: str) -> str:
    days = float(v)
    stamp = EPOCH + dt.timedelta(milliseconds=round(days * 86_400_000))
    if stamp.time() == dt.time(0):
        return stamp.date().isoformat()
    return stamp.isoformat(sep=" ", timespec="milliseconds" if stamp.microsecond else "seconds")


def _cell_text(c, shared: list[str], date_styles: set[int]) -> str | None:
    kind = c.get("t", "n")
    if kind == "inlineStr":
        return _text_of(c.find(_M + "is"))
    v = c.find(_M + "v")
    if v is None or v.text is None:
        return None
    raw = v.text
    if kind == "s":
        return shared[int(raw)]
    if kind == "b":
        return "TRUE" if raw.strip() == "1" else "FALSE"
    if kind in ("str", "e", "d"):
        return unescape_text(raw)
    style = int(c.get("s", "0"))
    if style in date_styles:
        return serial_text(raw)
    return number_text(raw)


def iter_sheet(data: bytes | str) -> Iterator[tuple[int, dict[int, str]]]:
    """(sheet row number, {column index: text}) for every row of the first sheet that has a cell."""
    import io

    source = io.BytesIO(data) if isinstance(data, (bytes, bytearray, memoryview)) else data
    with zipfile.ZipFile(source) as zf:
        shared = _shared_strings(zf)
        date_styles = _date_styles(zf)
        with zf.open(_first_sheet_path(zf)) as fh:
            row_no = 0
            for _, elem in ET.iterparse(fh, events=("end",)):
                if elem.tag != _M + "row":
                    continue
                row_no = int(elem.get("r")) if elem.get("r") else row_no + 1
                cells, col = {}, -1
                for c in elem.iter(_M + "c"):
                    ref = c.get("r")
                    col = column_index(_REF.match(ref).group(1)) if ref else col + 1
                    value = _cell_text(c, shared, date_styles)
                    if value is not None:
                        cells[col] = value
                elem.clear()
                if cells:
                    yield row_no, cells


# ------------------------------------------------------------------------------ writing

def escape_text(text: str) -> str:
    text = _ESCAPED.sub(lambda m: "_x005F" + m.group(0), text) if "_x" in text else text
    text = _INVALID_XML.sub(lambda m: "_x%04X_" % ord(m.group(0)), text)
    return escape(text).replace("\r", "&#13;")


class DaySerial(str):
    """A spreadsheet day serial, to be stored digit for digit in a date cell."""


def to_serial(value: dt.date | dt.datetime) -> float:
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    delta = value - EPOCH
    return delta.days + (delta.seconds + delta.microseconds / 1e6) / 86400


_STYLES = (
    f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n<styleSheet xmlns="{MAIN_NS}">'
    '<numFmts count="1"><numFmt numFmtId="164" formatCode="yyyy-mm-dd hh:mm:ss"/></numFmts>'
    '<fonts count="1"><font><sz val="11"/><name val="Calibri"/></font></fonts>'
    '<fills count="2"><fill><patternFill patternType="none"/></fill><fill><patternFill patternType="gray125"/></fill></fills>'
    '<borders count="1"><border><left/><right/><top/><bottom/><diagonal/></border></borders>'
    '<cellStyleXfs count="1"><xf numFmtId="0" fontId="0" fillId="0" borderId="0"/></cellStyleXfs>'
    '<cellXfs count="3"><xf numFmtId="0" fontId="0" fillId="0" borderId="0" xfId="0"/>'
    '<xf numFmtId="14" fontId="0" fillId="0" borderId="0" xfId="0" applyNumberFormat="1"/>'
    '<xf numFmtId="164" fontId="0" fillId="0" borderId="0" xfId="0" applyNumberFormat="1"/></cellXfs>'
    "</styleSheet>"
)
_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    '<Override PartName="/xl/worksheets/sheet1.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
    '<Override PartName="/xl/styles.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.styles+xml"/>'
    "</Types>"
)
_ROOT_RELS = (
    f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n<Relationships xmlns="{PKG_REL_NS}">'
    '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" Target="xl/workbook.xml"/>'
    "</Relationships>"
)
_WORKBOOK = (
    f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n<workbook xmlns="{MAIN_NS}" xmlns:r="{REL_NS}">'
    '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
)
_WORKBOOK_RELS = (
    f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n<Relationships xmlns="{PKG_REL_NS}">'
    '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" Target="worksheets/sheet1.xml"/>'
    '<Relationship Id="rId2" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/styles" Target="styles.xml"/>'
    "</Relationships>"
)


def _cell_xml(ref: str, value) -> str:
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return ""
    if isinstance(value, DaySerial):
        return f'<c r="{ref}" s="2"><v>{value.strip()}</v></c>'
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, dt.datetime):
        return f'<c r="{ref}" s="2"><v>{to_serial(value)!r}</v></c>'
    if isinstance(value, dt.date):
        return f'<c r="{ref}" s="1"><v>{int(to_serial(value))}</v></c>'
    if isinstance(value, int):
        return f'<c r="{ref}"><v>{value}</v></c>'
    if isinstance(value, float):
        return f'<c r="{ref}"><v>{value!r}</v></c>'
    text = str(value)
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape_text(text)}</t></is></c>'


def workbook_bytes(header: Sequence[str], rows: Iterable[Sequence],
                   row_numbers: Iterable[int] | None = None) -> tuple[bytes, int]:
    """A one-sheet workbook as bytes: `header` in row 1, then each row at the next sheet row
    (or at its entry of `row_numbers`, which must increase). Returns the bytes and the
    number of data rows."""
    letters = [column_letters(i) for i in range(len(header))]
    n = 0
    numbers = iter(row_numbers) if row_numbers is not None else None
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("[Content_Types].xml", _CONTENT_TYPES)
        zf.writestr("_rels/.rels", _ROOT_RELS)
        zf.writestr("xl/workbook.xml", _WORKBOOK)
        zf.writestr("xl/_rels/workbook.xml.rels", _WORKBOOK_RELS)
        zf.writestr("xl/styles.xml", _STYLES)
        with zf.open("xl/worksheets/sheet1.xml", "w") as out:
            out.write(f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n<worksheet xmlns="{MAIN_NS}"><sheetData>'
                      .encode())
            cells = "".join(_cell_xml(f"{letters[i]}1", h if h is None else str(h)) for i, h in enumerate(header))
            out.write(f'<row r="1">{cells}</row>'.encode())
            row_no = 1
            buf = []
            for row in rows:
                row_no = next(numbers) if numbers is not None else row_no + 1
                cells = "".join(_cell_xml(f"{letters[i]}{row_no}", v) for i, v in enumerate(row))
                buf.append(f'<row r="{row_no}">{cells}</row>')
                n += 1
                if len(buf) >= 1000:
                    out.write("".join(buf).encode())
                    buf = []
            out.write("".join(buf).encode())
            out.write(b"</sheetData></worksheet>")
    return buffer.getvalue(), n


def write_workbook(path: str, header: Sequence[str], rows: Iterable[Sequence],
                   row_numbers: Iterable[int] | None = None) -> int:
    """Write a one-sheet workbook (see `workbook_bytes`) to a local path or a URI on any
    filesystem Arrow supports. Written to a temporary name and moved, so a retried task
    replaces the file whole. Returns the number of data rows."""
    from contactflow.sources.files import write_bytes

    data, n = workbook_bytes(header, rows, row_numbers)
    write_bytes(path, data)
    return n
