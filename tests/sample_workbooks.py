"""Expected results for the sample workbooks, computed without Spark or the library's decoder.

The files are read with a DOM parser, and their cells are run through the SQL for archived sheets.
"""

import io
import re
import zipfile
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from decimal import Decimal
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from pandas._libs.parsers import STR_NA_VALUES

from reportflow.queries.sheets_sql import GAS_REPORT, OIL_REPORT, REPORT_STATUS
from tests.compare import load_table, run_sql, write_table


@dataclass
class SampleWorkbook:
    doc_id: int
    source_name: str
    publisher: str | None
    file_name: str
    delivered_at: datetime
    content: bytes | None
    guard: str = "ok"
    sheet_names: list = field(default_factory=list)
    cells: dict = field(default_factory=dict)
    failed_stage: str | None = None
    valid: list = field(default_factory=list)
    rejected: list = field(default_factory=list)

    def extent(self, axis):
        return max((position[axis] + 1 for position in self.cells), default=0)

    def counters(self):
        if self.failed_stage == "transform":
            return self.extent(0), 0, 0
        return len(self.valid) + len(self.rejected), len(self.valid), len(self.rejected)


def with_error_rate(extracted, loaded, rejected):
    return extracted, loaded, rejected, Decimal(f"{rejected / (extracted or 1):.4f}")


def compute_expected_samples(data_dir, tmp_dir):
    samples = [
        SampleWorkbook(**row) for row in load_table(data_dir, "workbooks").to_pylist()
    ]
    for sample in samples:
        sample.guard = _parse_workbook(sample)
    write_table(tmp_dir, "sheets", [(s.doc_id, s.source_name) for s in samples])
    write_table(
        tmp_dir,
        "sheet_rows",
        [row for sample in samples for row in _sheet_rows(sample)],
    )
    status = {
        row["doc_id"]: row["status"]
        for row in run_sql(tmp_dir, REPORT_STATUS).to_pylist()
    }
    records = defaultdict(list)
    for sql in (OIL_REPORT, GAS_REPORT):
        for row in run_sql(tmp_dir, f"{sql} ORDER BY row_id").to_pylist():
            volume = Decimal(f"{row['volume_m3']:.2f}")
            records[row["doc_id"]].append(
                (row["field_name"], row["production_date"], volume)
            )
    for sample in samples:
        key_counts = Counter(record[:2] for record in records[sample.doc_id])
        for record in records[sample.doc_id]:
            (sample.valid if key_counts[record[:2]] == 1 else sample.rejected).append(
                record
            )
        if sample.guard != "ok":
            sample.failed_stage = "extract"
        elif status[sample.doc_id] != "ok":
            sample.failed_stage = "transform"
        elif any(
            len(name) > 200 or volume >= 10**13 for name, _, volume in sample.valid
        ):
            sample.failed_stage = "load"
    return sorted(samples, key=lambda sample: sample.doc_id)


def _sheet_rows(sample):
    columns = range(sample.extent(1))
    for row in range(sample.extent(0)):
        yield sample.doc_id, row, [
            sample.cells.get((row, column)) for column in columns
        ]


def _parse_workbook(sample):
    if sample.content is None:
        return "missing"
    if not sample.file_name.lower().endswith((".xlsx", ".xls")):
        return "unsupported"
    try:
        archive = zipfile.ZipFile(io.BytesIO(sample.content))
        sheet_rel_ids = _read_attribute_map(
            archive, "workbook.xml", "sheet", "name", "r:id"
        )
        if "Tables" not in sheet_rel_ids:
            return "no_sheet"
        targets = _read_attribute_map(
            archive, "_rels/workbook.xml.rels", "Relationship", "Id", "Target"
        )
        sample.cells = dict(
            _cells(archive, targets[sheet_rel_ids["Tables"]].removeprefix("/xl/"))
        )
    except (zipfile.BadZipFile, ExpatError):
        return "unreadable"
    sample.sheet_names = list(sheet_rel_ids)
    return "ok"


def _cells(archive, part):
    shared_strings = [
        _element_text(item, "t")
        for item in _read_xml_elements(archive, "sharedStrings.xml", "si")
    ]
    format_codes = {
        "14": "yy",
        **_read_attribute_map(
            archive, "styles.xml", "numFmt", "numFmtId", "formatCode"
        ),
    }
    [styles] = _read_xml_elements(archive, "styles.xml", "cellXfs")
    is_date = [
        "yy" in format_codes.get(style.getAttribute("numFmtId"), "")
        for style in styles.childNodes
    ]
    for row in _read_xml_elements(archive, part, "row"):
        column = -1
        for cell in row.getElementsByTagName("c"):
            letter = re.match("[A-Z]", cell.getAttribute("r"))
            column = ord(letter[0]) - ord("A") if letter else column + 1
            position = int(row.getAttribute("r")) - 1, column
            cell_type = cell.getAttribute("t")
            value = _element_text(cell, "v") or _element_text(cell, "t")
            if cell_type in ("s", "b"):
                value = (shared_strings if cell_type == "s" else ["False", "True"])[
                    int(value)
                ]
            if cell_type == "e" or value in STR_NA_VALUES:
                continue
            if not cell_type and is_date[int(cell.getAttribute("s") or 0)]:
                yield position, (
                    str(datetime(1899, 12, 30) + timedelta(float(value)))[:19],
                    None,
                )
            else:
                yield position, (value, None if cell_type else float(value))


def _read_xml_elements(archive, part, tag):
    if f"xl/{part}" not in archive.namelist():
        return []
    return minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagName(tag)


def _read_attribute_map(archive, part, tag, key_attr, value_attr):
    return {
        e.getAttribute(key_attr): e.getAttribute(value_attr)
        for e in _read_xml_elements(archive, part, tag)
    }


def _element_text(element, tag):
    return "".join(
        node.data for e in element.getElementsByTagName(tag) for node in e.childNodes
    )
