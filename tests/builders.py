"""Builders for small test sheets, workbooks and records. All names and values are synthetic."""

import io
import zipfile
from datetime import datetime
from xml.sax.saxutils import escape, quoteattr
from reportflow.specs import OIL

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def make_report_grid(*data_rows, spec=OIL, years=(2023, 2024)):
    """Build a report grid with its title at row index 1 and its data starting at row index 4."""
    header_rows = [
        [],
        [f"{spec.title_marker} Daily output"],
        [None, *years],
        ["m3 a day"],
    ]
    return [
        *header_rows,
        *data_rows,
        [spec.stop_prefix.capitalize()],
        ["Vertical", 7, 8],
    ]


def cell(value):
    if value is None or isinstance(value, dict):
        return value
    return {"text": str(value), "num": None if isinstance(value, str) else float(value)}


def sheet_rows(doc_id, grid):
    return [
        (doc_id, index, [cell(value) for value in row])
        for index, row in enumerate(grid)
    ]


def make_xlsx(sheets, styles=None, strings=None, options=""):
    """Build .xlsx bytes from a mapping of sheet name to the XML inside its ``sheetData``."""
    files, relationships, sheet_elements = {}, [], []

    def add_part(name, rel_type, root_tag, xml):
        files[f"xl/{name}.xml"] = (
            f'<{root_tag} xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}">{xml}</{root_tag}>'
        )
        return f'<Relationship Id="{name}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="/xl/{name}.xml"/>'

    for n, (name, xml) in enumerate(sheets.items()):
        relationships.append(
            add_part(
                f"sheet{n}", "worksheet", "worksheet", f"<sheetData>{xml}</sheetData>"
            )
        )
        sheet_elements.append(f'<sheet name={quoteattr(name)} r:id="sheet{n}"/>')
    if styles is not None:
        relationships.append(add_part("styles", "styles", "styleSheet", styles))
    if strings is not None:
        relationships.append(add_part("strings", "sharedStrings", "sst", strings))
    workbook_rel = add_part(
        "book",
        "officeDocument",
        "workbook",
        f"{options}<sheets>{''.join(sheet_elements)}</sheets>",
    )
    files["_rels/.rels"] = f"<Relationships>{workbook_rel}</Relationships>"
    files["xl/_rels/book.xml.rels"] = (
        f"<Relationships>{''.join(relationships)}</Relationships>"
    )

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in files.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def make_workbook(grid, sheet_name="Tables"):
    def render_cell(value):
        if isinstance(value, str):
            return f'<c t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "<c/>" if value is None else f"<c><v>{value}</v></c>"

    return make_xlsx(
        {
            sheet_name: "".join(
                f"<row>{''.join(map(render_cell, row))}</row>" for row in grid
            )
        }
    )


def make_delivery(doc_id, content, spec=OIL, **fields):
    """Build a workbook archive row. ``content`` is a grid, bytes or ``None``."""
    return {
        "doc_id": doc_id,
        "source_name": spec.source_name,
        "publisher": "North Office",
        "file_name": "review.xlsx",
        "delivered_at": datetime(2025, 1, 1),
        "content": make_workbook(content) if isinstance(content, list) else content,
        **fields,
    }


def record(row_id, **fields):
    """Build a raw record that is valid and has a unique key, unless overridden by ``fields``."""
    return {
        "row_id": row_id,
        "batch_id": 1,
        "source_name": OIL.source_name,
        "field_name": "LIGHT",
        "operator": f"Operator {row_id}",
        "production_date": "2024-01-01",
        "volume_m3": "1000",
        **fields,
    }
