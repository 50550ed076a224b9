"""Minimal reading and writing of .xlsx workbooks (Office Open XML).

Used inside Spark tasks: one task reads or writes whole workbooks, since a
workbook is a zip archive that cannot be split.  Only cell values matter:
shared and inline strings, numbers, booleans, date-styled numbers, and the
cached results of formulas.  Files are opened through ``pyarrow.fs`` so the
same code works on local, HDFS or object-store paths.
"""

from __future__ import annotations

import datetime as dt
import functools
import io
import re
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import batched
from xml.etree import ElementTree as ET
from xml.parsers import expat
from xml.sax.saxutils import escape

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

# Rows and columns of one worksheet.
MAX_SHEET_ROWS = 1_048_576

# Rows compressed in one go.
_ROWS_AT_ONCE = 256

# Bytes of a sheet parsed in one go.
_BYTES_AT_ONCE = 1 << 16

# Built-in number formats that display dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | set(range(45, 48))

# Excel's day zero for the 1900 date system.
_EXCEL_EPOCH = dt.datetime(1899, 12, 30)

Cell = str | int | float | bool | None


def column_letters(index: int) -> str:
    """0 -> A, 25 -> Z, 26 -> AA."""
    out = ""
    index += 1
    while index:
        index, rem = divmod(index - 1, 26)
        out = chr(65 + rem) + out
    return out


@functools.lru_cache(maxsize=1 << 15)
def _index_of_letters(letters: str) -> int:
    return column_index(letters)


def column_index(ref: str) -> int:
    """Zero-based column of a cell reference such as 'AB12'."""
    n = 0
    for ch in ref:
        if not ch.isalpha():
            break
        n = n * 26 + (ord(ch.upper()) - 64)
    return n - 1


# ------------------------------------------------------------------ writing

_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    "{sheets}</Types>"
)
_SHEET_TYPE = (
    '<Override PartName="/xl/worksheets/sheet{n}.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
)
_ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    f'<Relationships xmlns="{_PKG_REL_NS}">'
    '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" '
    'Target="xl/workbook.xml"/></Relationships>'
)


_CONTROL = re.compile(r"[\x00-\x08\x0b\x0c\x0e-\x1f]")
_SPECIAL = re.compile(r"[&<>\x00-\x08\x0b-\x1f]")
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")


def _encode_text(text: str) -> str:
    """XML text that survives parsing: CR as a character reference, other
    control characters in the spreadsheet _xHHHH_ form."""
    if not _SPECIAL.search(text):
        return text
    text = escape(text).replace("\r", "&#13;")
    return _CONTROL.sub(lambda m: f"_x{ord(m.group()):04X}_", text)


def _decode_text(text: str) -> str:
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), text) if "_x" in text else text


def _cell_xml(ref: str, value: Cell) -> str:
    if value is None or value == "":
        return ""
    if type(value) is str:
        return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{_encode_text(value)}</t></is></c>'
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, int):
        return f'<c r="{ref}"><v>{value}</v></c>'
    if isinstance(value, float):
        return f'<c r="{ref}"><v>{repr(value)}</v></c>'
    return _cell_xml(ref, str(value))


def _sheet_xml(rows: Iterable[tuple[int, list[Cell]]]) -> Iterator[str]:
    yield '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    yield f'<worksheet xmlns="{_NS["m"]}"><sheetData>'
    letters: list[str] = []
    for number, cells in rows:
        while len(letters) < len(cells):
            letters.append(column_letters(len(letters)))
        body = "".join([_cell_xml(f"{a}{number}", v) for a, v in zip(letters, cells) if v is not None])
        yield f'<row r="{number}">{body}</row>'
    yield "</sheetData></worksheet>"


def workbook_bytes(sheets: list[tuple[str, Iterable[tuple[int, list[Cell]]]]]) -> bytes:
    """A workbook with the given sheets; each sheet is (name, [(row number, cells)])."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("[Content_Types].xml", _CONTENT_TYPES.format(sheets="".join(_SHEET_TYPE.format(n=i + 1) for i in range(len(sheets)))))
        z.writestr("_rels/.rels", _ROOT_RELS)
        names = "".join(
            f'<sheet name="{escape(name)}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (name, _) in enumerate(sheets)
        )
        z.writestr(
            "xl/workbook.xml",
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            f'<workbook xmlns="{_NS["m"]}" xmlns:r="{_REL_NS}"><sheets>{names}</sheets></workbook>',
        )
        rels = "".join(
            f'<Relationship Id="rId{i + 1}" '
            'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
            f'Target="worksheets/sheet{i + 1}.xml"/>'
            for i in range(len(sheets))
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><Relationships xmlns="{_PKG_REL_NS}">{rels}</Relationships>',
        )
        for i, (_, rows) in enumerate(sheets):
            with z.open(f"xl/worksheets/sheet{i + 1}.xml", "w") as f:
                for parts in batched(_sheet_xml(rows), _ROWS_AT_ONCE):
                    f.write("".join(parts).encode("utf-8"))
    return buf.getvalue()


def write_file(uri: str, data: bytes) -> None:
    """Write bytes to a local path or a file-system URI."""
    from pyarrow import fs

    filesystem, path = fs.FileSystem.from_uri(uri if "://" in uri else "file://" + uri.removeprefix("file:"))
    parent = path.rsplit("/", 1)[0]
    filesystem.create_dir(parent, recursive=True)
    with filesystem.open_output_stream(path) as out:
        out.write(data)


def read_file(uri: str) -> bytes:
    from pyarrow import fs

    filesystem, path = fs.FileSystem.from_uri(uri if "://" in uri else "file://" + uri.removeprefix("file:"))
    with filesystem.open_input_file(path) as f:
        return f.read()


# ------------------------------------------------------------------ reading


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    try:
        root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    except KeyError:
        return []
    return ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in root.findall("m:si", _NS)]


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date."""
    try:
        root = ET.fromstring(z.read("xl/styles.xml"))
    except KeyError:
        return set()
    custom = {}
    for nf in root.findall("m:numFmts/m:numFmt", _NS):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", nf.get("formatCode", "")).lower()
        custom[int(nf.get("numFmtId"))] = bool(re.search(r"[dy]", code)) or ("h" in code and "s" in code)
    out = set()
    for i, xf in enumerate(root.findall("m:cellXfs/m:xf", _NS)):
        fid = int(xf.get("numFmtId", "0"))
        if fid in _DATE_FORMAT_IDS or custom.get(fid, False):
            out.add(i)
    return out


def _sheet_path(z: zipfile.ZipFile, sheet: str) -> str | None:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    rid = None
    for s in wb.findall("m:sheets/m:sheet", _NS):
        if s.get("name") == sheet:
            rid = s.get(f"{{{_REL_NS}}}id")
    if rid is None:
        return None
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for r in rels:
        if r.get("Id") == rid:
            target = r.get("Target")
            return target.lstrip("/") if target.startswith("/") else "xl/" + target
    return None


def _number_text(v: str) -> str:
    """Whole numbers without '.0', others as Python prints floats."""
    x = float(v)
    if x.is_integer() and abs(x) < 2**63:
        return str(int(x))
    return repr(x)


def _date_text(v: str) -> str:
    d = _EXCEL_EPOCH + dt.timedelta(days=float(v))
    d = d.replace(microsecond=0) if d.microsecond < 500_000 else (d + dt.timedelta(seconds=1)).replace(microsecond=0)
    return d.strftime("%Y-%m-%d %H:%M:%S")


def read_sheet(data: bytes, sheet: str) -> Iterator[tuple[int, dict[int, str]]] | None:
    """(row number, {column index: text}) for every row of a sheet, or None without the sheet.

    Error cells read as None.  Cells come back as text exactly as Excel
    stores them: strings unchanged, numbers as plain decimals, booleans as
    TRUE / FALSE, date-styled numbers as 'yyyy-MM-dd HH:mm:ss'.
    """
    z = zipfile.ZipFile(io.BytesIO(data))
    path = _sheet_path(z, sheet)
    if path is None:
        return None
    strings = _shared_strings(z)
    dates = _date_styles(z)

    def text_of(kind: str, style: str, inline: list[str], value: str) -> str | None:
        if kind == "inlineStr":
            return _decode_text("".join(inline))
        if not value or kind == "e":
            return None
        if kind == "s":
            return _decode_text(strings[int(value)])
        if kind == "str":
            return value
        if kind == "b":
            return "TRUE" if value == "1" else "FALSE"
        return _date_text(value) if int(style) in dates else _number_text(value)

    return _parsed_rows(z, path, text_of)


def _parsed_rows(
    z: zipfile.ZipFile, path: str, text_of: Callable[[str, str, list[str], str], str | None]
) -> Iterator[tuple[int, dict[int, str]]]:
    """The rows of a sheet, parsed a piece at a time without building a tree of its cells."""
    row_tag, cell_tag, value_tag, text_tag = (f"{_NS['m']} {name}" for name in ("row", "c", "v", "t"))
    parser = expat.ParserCreate(namespace_separator=" ")
    parser.buffer_text = True
    done: list[tuple[int, dict[int, str]]] = []
    cells: dict[int, str] = {}
    number, column = 0, -1
    cell: dict[str, str] = {}
    inline: list[str] = []
    value: list[str] = []

    def start(tag: str, attributes: dict[str, str]) -> None:
        nonlocal cells, number, column, cell, inline, value
        if tag == text_tag:
            parser.CharacterDataHandler = inline.append
        elif tag == value_tag:
            parser.CharacterDataHandler = value.append
        elif tag == cell_tag:
            ref = attributes.get("r")
            column = _index_of_letters(ref.rstrip("0123456789")) if ref else column + 1
            cell, inline, value = attributes, [], []
        elif tag == row_tag:
            number = int(attributes.get("r") or number + 1)
            cells, column = {}, -1

    def end(tag: str) -> None:
        if tag == text_tag or tag == value_tag:
            parser.CharacterDataHandler = None
        elif tag == cell_tag:
            text = text_of(cell.get("t", "n"), cell.get("s", "0"), inline, "".join(value))
            if text is not None:
                cells[column] = text
        elif tag == row_tag:
            done.append((number, cells))

    parser.StartElementHandler, parser.EndElementHandler = start, end
    with z.open(path) as f:
        while True:
            piece = f.read(_BYTES_AT_ONCE)
            try:
                parser.Parse(piece, not piece)
            except expat.ExpatError as problem:
                raise ET.ParseError(str(problem)) from problem
            yield from done
            done.clear()
            if not piece:
                return
