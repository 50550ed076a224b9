"""Registers read from workbook files with any columns, and joint versions over time."""

import io
import re
import zipfile
from collections import Counter
from xml.etree import ElementTree

import duckdb
import pytest

from weldledger.functions.text import WHITESPACE
from weldledger.operators.history import COMPARED_COLUMNS, joint_states, joint_versions, keyed_rows, restore_registers
from weldledger.operators.workbook_progress import progress_by_file
from weldledger.plans import site_files
from weldledger.plans import sql_parts as q
from weldledger.session import run_dir
from weldledger.sources.catalogue import catalogue_from_files, latest_snapshot
from weldledger.sources.workbook_cells import load_workbooks
from weldledger.sources.workbooks import MISSING_TOKENS
from weldledger.sources.xlsx import workbook_bytes

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"


def plain_cells(content: bytes) -> dict[tuple[int, int], str] | str:
    """All cells of the sheet Master_Data by row and column, read with nothing but an XML parser."""
    try:
        book = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return "unreadable"
    part = {name: ElementTree.fromstring(book.read(name)) for name in book.namelist() if name.endswith((".xml", ".rels"))}
    ids = {s.get("name"): s.get("{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id") for s in part["xl/workbook.xml"].iter(f"{MAIN}sheet")}
    if "Master_Data" not in ids:
        return "no_register"
    target = next(r.get("Target") for r in part["xl/_rels/workbook.xml.rels"] if r.get("Id") == ids["Master_Data"])
    shared = ["".join(t.text or "" for t in s.iter(f"{MAIN}t")) for s in part.get("xl/sharedStrings.xml", ())]
    cells = {}
    for c in part[f"xl/{target}"].iter(f"{MAIN}c"):
        letters, row = re.fullmatch("([A-Z]+)([0-9]+)", c.get("r")).groups()
        text = "".join(t.text or "" for t in c.iter(f"{MAIN}t")) if c.get("t") == "inlineStr" else c.findtext(f"{MAIN}v")
        if c.get("t") == "s":
            text = shared[int(text)]
        elif c.get("t") is None and c.get("s", "0") != "0":
            text = duckdb.execute("SELECT strftime(DATE '1899-12-30' + CAST(? AS INT), '%Y-%m-%d 00:00:00')", [text]).fetchone()[0]
        elif c.get("t") is None:
            text = str(int(float(text))) if float(text) == int(float(text)) else repr(float(text))
        column = 0
        for letter in letters:
            column = column * 26 + ord(letter) - 64
        cells[int(row), column - 1] = text
    return cells


def clean(text: str) -> str:
    text = text.strip(WHITESPACE).upper()
    return "" if text in ("NAN", "NAT") else text


def normalized_dates(texts: list[str]) -> list[str]:
    con = duckdb.connect()
    con.execute("CREATE TABLE given (i INT, weld_date VARCHAR)")
    if texts:
        con.executemany("INSERT INTO given VALUES (?, ?)", list(enumerate(texts)))
    ctes, last = q.date_reading_ctes("given")
    return [v for (v,) in con.execute(f"WITH {ctes.strip()} SELECT {q.normalized()} FROM {last} ORDER BY i").fetchall()]


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def registers(spark, folder) -> dict:
    """Per file: its row of the table, and its plain cells, cleaned, or why there are none."""
    out = {}
    for r in spark.read.parquet(f"{folder}/workbook_files.parquet").collect():
        cells = plain_cells(bytes(r.content))
        if isinstance(cells, dict):
            headers = {c: t for (row, c), t in cells.items() if row == 1}
            filled = {at: clean(t) for at, t in cells.items() if at[0] > 1 and t not in MISSING_TOKENS}
            dates = [at for at in filled if "DATE" in headers.get(at[1], "").upper()]
            filled |= zip(dates, normalized_dates([filled[at] for at in dates]))
            cells = headers, filled
        out[r.file_id] = r, cells
    return out


def test_cells_of_all_files(spark, folder, registers):
    expected = Counter(
        (file_id, row, c, cells[0][c], value)
        for file_id, (_, cells) in registers.items() if not isinstance(cells, str)
        for (row, c), value in cells[1].items() if c in cells[0]
    )
    assert Counter(map(tuple, site_files.load_workbook_files(spark, folder).collect())) == expected and len(expected) > 1000


def test_progress_of_sites(spark, folder, registers):
    """The figures come from SQL over wide rows whose columns Python picked by their headers."""
    tests = {
        "inch_dia": lambda h: "DIA" in h,
        "fw_report_no": lambda h: "F&W REPORT" in h,
        "xr_no": lambda h: h.strip() in ("RT NO", "RT NO.") or h.strip().startswith("XR NO"),
        "r1_report_no": lambda h: "R1" in h and "REPORT" in h,
        **{f"r{i}_result": lambda h, i=i: f"R{i}" in h and "RESULT" in h for i in (1, 2, 3)},
    }
    newest = {}
    for r, cells in sorted(registers.values(), key=lambda x: x[0].path, reverse=True):
        if r.site not in newest or r.modified_at >= newest[r.site][0].modified_at:
            newest[r.site] = r, cells
    expected = {}
    for site, (r, cells) in newest.items():
        if isinstance(cells, str):
            expected[site] = (r.file_id, cells, *[None] * 8)
            continue
        headers, filled = cells
        chosen = [next((c for c in sorted(headers) if test(headers[c].upper())), None) for test in tests.values()]
        last = max(row for row, _ in filled)
        con = duckdb.connect()
        con.execute(f"CREATE TABLE joints ({', '.join(f'{c} VARCHAR' for c in tests)})")
        con.executemany(f"INSERT INTO joints VALUES ({', '.join('?' * 7)})", [[filled.get((row, c)) for c in chosen] for row in range(2, last + 1)])
        welding = con.execute(f"SELECT total_joints, done_joints, total_dia, done_dia, progress_pct FROM ({q.weld_progress_select('', 'joints')})").fetchone()
        scope = f"(SELECT {q.weight()} AS w, {q.rt_status()} AS s FROM joints WHERE {q.in_scope()})"
        sums = f"SELECT count(*) AS n, coalesce(sum(w), 0) AS d, coalesce(sum(w) FILTER (s = 'ACC'), 0) AS a FROM {scope}"
        inspection = con.execute(f"SELECT n, CAST(d AS DOUBLE), {q.pct('a', 'd')} FROM ({sums})").fetchone()
        expected[site] = (r.file_id, "ok", *welding, *(inspection if chosen[2] is not None else [None] * 3))
    got = site_files.site_progress_from_workbooks(spark, folder).collect()
    assert {r.site: tuple(r)[1:] for r in got} == expected and len(got) == len(expected)
    assert {status for _, status, *_ in expected.values()} == {"ok", "no_register", "unreadable"}


def test_files_of_a_folder(spark, tmp_path):
    """Made-up workbooks: swapped columns, a blank row, no header, and files that break off."""
    rows = [(1, ["Size DIA", None, "F&W Report"]), (2, [1.5, "x", "R-1"]), (4, ["2", None, " nan "]), (5, ["", "NA", None]), (6, [None, "y"])]
    whole = workbook_bytes([("Cover", [(1, ["a"])]), ("Master_Data", rows)])
    broken = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(whole)) as source, zipfile.ZipFile(broken, "w") as target:
        for name in source.namelist():
            data = source.read(name)
            target.writestr(name, data[:-40] if name.endswith("sheet2.xml") else data)
    contents = {"a/1": whole, "b/1": whole[:200], "c/1": broken.getvalue(), "d/1": workbook_bytes([("Other", rows)]), "e/1": b"PK", "f/1": workbook_bytes([("Master_Data", [])])}
    for name, data in contents.items():
        (tmp_path / name[0]).mkdir()
        (tmp_path / f"{name}.xlsx").write_bytes(data)
    files = catalogue_from_files(spark, str(tmp_path), content=True)
    assert latest_snapshot(files).count() == 6
    load = load_workbooks(files, run_dir(spark, "files"), ("site",))
    cells = [("a", 2, 0, "Size DIA", "1.5"), ("a", 2, 2, "F&W Report", "R-1"), ("a", 4, 0, "Size DIA", "2"), ("a", 4, 2, "F&W Report", "")]
    assert sorted(map(tuple, load.cells.collect())) == cells
    found = {r.site: r for r in load.files.collect()}
    assert {s: r.status for s, r in found.items()} == dict(a="ok", b="unreadable", c="unreadable", d="no_register", e="unreadable", f="ok")
    assert all((r.reason is None) == (r.status == "ok") for r in found.values()) and found["a"].last_row == 6
    progress = {r.site: tuple(r)[2:] for r in progress_by_file(load.cells, load.files, "site").collect()}
    assert progress["a"] == (5, 1, 3.5, 1.5, 42, None, None, None)
    assert progress["f"] == (0, 0, 0.0, 0.0, 0, None, None, None) and progress["c"] == (None,) * 8
    assert load_workbooks(files.limit(0), run_dir(spark, "files"), ("site",)).files.count() == 0


def test_versions_restore_every_register(spark, odd):
    catalogue, joints = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("snapshots", "weld_joints"))
    states = joint_states(keyed_rows(catalogue, joints), columns=COMPARED_COLUMNS, facts=()).cache()
    versions = joint_versions(states)
    back = restore_registers(versions, catalogue)
    listed = states.select(back.columns)
    assert versions.count() < listed.count() == back.count()
    assert listed.exceptAll(back).count() == 0
