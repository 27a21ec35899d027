"""Helpers to build small .xlsx files for tests and parse sample workbooks with regexes."""

import html
import io
import re
import zipfile
from datetime import date, timedelta
from string import ascii_uppercase

MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
EXCEL_EPOCH = date(1899, 12, 30)
STYLES_XML = f"""<styleSheet {MAIN_XMLNS}>
    <numFmts>
        <numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>
        <numFmt numFmtId="165" formatCode="[Red]0.0&quot; days&quot;"/>
    </numFmts>
    <cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
</styleSheet>"""


class RawCellXml(str):
    """Raw XML for a cell: everything between the cell reference and the closing tag."""


def build_workbook(
    rows: list[list],
    shared_strings: str = "",
    properties: str = "",
    trailing_xml: str = "",
) -> bytes:
    """Build a two-sheet workbook with the rows in its first sheet, which is stored second."""

    def cell_xml(cell_ref: str, value) -> str:
        if isinstance(value, RawCellXml):
            return f'<c r="{cell_ref}" {value}</c>'
        if isinstance(value, str):
            return f'<c r="{cell_ref}" t="inlineStr"><is><t>{html.escape(value)}</t></is></c>'
        if isinstance(value, bool):
            return f'<c r="{cell_ref}" t="b"><v>{int(value)}</v></c>'
        if isinstance(value, date):
            return f'<c r="{cell_ref}" s="1"><v>{(value - EXCEL_EPOCH).days}</v></c>'
        return "" if value is None else f'<c r="{cell_ref}"><v>{value}</v></c>'

    def relationships_xml(**targets: tuple[str, str]) -> str:
        entries = (
            f'<Relationship Id="{rel_id}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{path}"/>'
            for rel_id, (rel_type, path) in targets.items()
        )
        return f"<Relationships>{''.join(entries)}</Relationships>"

    rows_xml = "".join(
        f'<row r="{n}">{"".join(cell_xml(f"{c}{n}", v) for c, v in zip(ascii_uppercase, row))}</row>'
        for n, row in enumerate(rows, start=1)
    )
    sheet_data_xml = f"<sheetData>{rows_xml}{trailing_xml}</sheetData>"
    sheets_xml = (
        '<sheets><sheet name="Data" r:id="a"/><sheet name="Notes" r:id="b"/></sheets>'
    )
    parts = {
        "_rels/.rels": relationships_xml(a=("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook {MAIN_XMLNS} xmlns:r="{RELATIONSHIPS_NS}">{properties}{sheets_xml}</workbook>',
        "xl/_rels/workbook.xml.rels": relationships_xml(
            a=("worksheet", "/xl/worksheets/sheet2.xml"),
            b=("worksheet", "worksheets/sheet1.xml"),
            c=("styles", "styles.xml"),
            d=("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": f"<worksheet {MAIN_XMLNS}><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {MAIN_XMLNS}>{sheet_data_xml}</worksheet>",
        "xl/styles.xml": STYLES_XML,
        "xl/sharedStrings.xml": f"<sst {MAIN_XMLNS}>{shared_strings}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def read_sheet_values(content: bytes) -> dict[str, dict[int, object]] | None:
    """Return the first sheet's values by header and row number, or None if not a zip archive."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts = {name: archive.read(name).decode() for name in archive.namelist()}

    def extract_text(markup: str) -> str:
        return html.unescape(re.sub("<[^>]*>", "", markup))

    rel_id = re.search(r'<sheet [^>]*r:id="(\w+)"', parts["xl/workbook.xml"])[1]
    sheet_path = re.search(
        f'Id="{rel_id}"[^>]*Target="([^"]*)"', parts["xl/_rels/workbook.xml.rels"]
    )[1]
    shared_strings = re.findall(
        "<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.DOTALL
    )
    parsers = {
        "": float,
        ' t="s"': lambda text: extract_text(shared_strings[int(text)]),
        ' t="inlineStr"': str,
        ' t="b"': lambda text: text == "1",
        ' t="e"': lambda text: None,
        ' s="1"': lambda text: EXCEL_EPOCH + timedelta(int(float(text))),
    }
    columns: dict[str, dict[int, object]] = {}
    cells = re.findall(
        r'<c r="([A-Z]+)(\d+)"([^>]*)>(.*?)</c>', parts[f"xl/{sheet_path}"], re.DOTALL
    )
    for col_letter, row_no, attrs, markup in cells:
        columns.setdefault(col_letter, {})[int(row_no)] = parsers[attrs](
            extract_text(markup)
        )
    return {cells.pop(1): cells for cells in reversed(columns.values()) if cells.get(1)}
