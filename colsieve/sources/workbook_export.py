"""Export a table as Excel workbooks. Spark renders rows as XML, and tasks stream them to files."""

import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from datetime import date

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    datediff,
    format_string,
    length,
    lit,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import BooleanType, DateType, NumericType, StructField

from colsieve.functions.cells import FLOAT_TYPES, as_category, column, finite_or_null
from colsieve.shared_folder import qualify_path, list_names
from colsieve.sources.folders import open_location

# A file can get 1.5 times the requested rows, and a worksheet is limited to 1,048,576.
MAX_ROWS_PER_FILE = 690_000

# The number of significant digits that spreadsheet applications preserve.
_EXACT_DIGITS = 15

# Day 0 of the 1904 date system, which avoids the 1900 system's leap year bug.
_EXCEL_EPOCH = date(1904, 1, 1)

# OOXML content types and namespaces.
_SPREADSHEET_MIME_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_WORKBOOK_CONTENT_TYPES = {
    "xlsx": f"{_SPREADSHEET_MIME_PREFIX}.sheet.main+xml",
    "xlsm": "application/vnd.ms-excel.sheet.macroEnabled.main+xml",
}
_RELATIONSHIPS_CONTENT_TYPE = "application/vnd.openxmlformats-package.relationships+xml"
_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

# Characters that XML forbids or normalizes; OOXML escapes them as _xHHHH_.
_UNSAFE_CHAR_PATTERN = r"[\x00-\x08\x0B-\x1F\x{FFFE}\x{FFFF}]"

# Text that needs no escaping. Java regexes use a lookup table for listed characters, but not ranges.
_SAFE_LATIN_CHARS = "".join(
    rf"\x{code:02X}" for code in range(0x20, 0x100) if chr(code) not in "&<>_"
)
_SAFE_TEXT_PATTERN = rf"\A[{_SAFE_LATIN_CHARS}\u0100-\uD7FF]*+\z"

_WORKBOOK_XML = f"""<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><workbookPr date1904="1"/>
<sheets><sheet name="Sheet1" sheetId="1" r:id="worksheet"/></sheets></workbook>"""

_STYLES_XML = f"""<styleSheet xmlns="{_MAIN_NS}">
<numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/></numFmts>
<fonts><font/></fonts><fills><fill/></fills><borders><border/></borders>
<cellStyleXfs><xf/></cellStyleXfs>
<cellXfs><xf numFmtId="0"/><xf numFmtId="164" applyNumberFormat="1"/></cellXfs></styleSheet>"""


def export_workbooks(
    df: DataFrame,
    folder: str,
    rows_per_file: int = 150_000,
    file_name_fn: Callable[[int], str] = "rows-{:06d}.xlsx".format,
) -> None:
    """Write a DataFrame to an empty folder as single-sheet workbooks with a header in row 1.

    Writes at least one file, with about `rows_per_file` rows each. `file_name_fn` maps a zero-based
    file index to its name; a name ending in `.xlsm` produces a macro-enabled workbook.

    Nulls, non-finite numbers and dates outside the years 1904 to 9999 become empty cells. Integers
    and decimals that exceed spreadsheet precision are written as text. Text is never truncated.
    """
    spark = df.sparkSession
    if not 1 <= rows_per_file <= MAX_ROWS_PER_FILE:
        raise ValueError(f"rows_per_file must be between 1 and {MAX_ROWS_PER_FILE}")
    if list_names(spark, folder):
        raise ValueError(f"{folder} is not empty")
    uri = qualify_path(spark, folder)
    row_count = df.count()
    header_expr = _row([_text_cell_xml(lit(name)) for name in df.columns])
    header_xml = spark.range(1).select(header_expr).first()[0]

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_name = file_name_fn(TaskContext.get().partitionId())
        _write_workbook(
            uri,
            file_name,
            header_xml,
            ("".join(batch[0].to_pylist()) for batch in batches),
        )
        yield pa.record_batch({"name": [file_name]})

    if row_count:
        # Render after the shuffle, since the XML is several times larger than the source rows.
        partitioned_df = df.repartition(max(1, round(row_count / rows_per_file)))
        xml_df = partitioned_df.select(
            _row([_cell_xml(field) for field in df.schema]).alias("xml")
        )
        xml_df.mapInArrow(write_partition, "name string").count()
    else:
        _write_workbook(uri, file_name_fn(0), header_xml, [])


def _row(cells: list[Column]) -> Column:
    """Build a row's XML. Cells are positional, so nulls become empty cells to keep columns aligned."""
    filled_cells = [coalesce(cell, lit("<c/>")) for cell in cells]
    return concat(lit("<row>"), *filled_cells, lit("</row>"))


def _cell_xml(field: StructField) -> Column:
    value = column(field.name)
    text = as_category(field)
    if isinstance(field.dataType, BooleanType):
        return _value_cell_xml(value.cast("int"), ' t="b"')
    if isinstance(field.dataType, DateType):
        serial_date = when(
            value.between(_EXCEL_EPOCH, date.max), datediff(value, lit(_EXCEL_EPOCH))
        )
        return _value_cell_xml(serial_date, ' s="1"')
    if isinstance(field.dataType, FLOAT_TYPES):
        return _value_cell_xml(finite_or_null(value))
    if isinstance(field.dataType, NumericType):
        return when(length(text) > _EXACT_DIGITS, _inline_string_xml(text)).otherwise(
            _value_cell_xml(text)
        )
    return _text_cell_xml(text)


def _value_cell_xml(value: Column, attributes: str = "") -> Column:
    return concat(lit(f"<c{attributes}><v>"), value.cast("string"), lit("</v></c>"))


def _text_cell_xml(text: Column) -> Column:
    def escape_token(token: Column) -> Column:
        escape_sequence = format_string("_x%04X_", F.ascii(token))
        return when(token.rlike(_UNSAFE_CHAR_PATTERN), escape_sequence).otherwise(token)

    xml_text = regexp_replace(text, "_(?=x[0-9A-Fa-f]{4})", "_x005F_")
    for char, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        xml_text = replace(xml_text, lit(char), lit(entity))
    tokens = transform(
        split(xml_text, f"(?={_UNSAFE_CHAR_PATTERN})|(?<={_UNSAFE_CHAR_PATTERN})"),
        escape_token,
    )
    escaped = when(text.rlike(_UNSAFE_CHAR_PATTERN), array_join(tokens, "")).otherwise(
        xml_text
    )
    space_attr = ' xml:space="preserve"'
    plain_cell = when(
        text.contains(" "), _inline_string_xml(text, space_attr)
    ).otherwise(_inline_string_xml(text))
    return when(
        ~text.rlike(_SAFE_TEXT_PATTERN), _inline_string_xml(escaped, space_attr)
    ).otherwise(plain_cell)


def _inline_string_xml(escaped: Column, attributes: str = "") -> Column:
    opening_tags = f'<c t="inlineStr"><is><t{attributes}>'
    return concat(lit(opening_tags), escaped, lit("</t></is></c>"))


def _write_workbook(
    uri: str, file_name: str, header_xml: str, rows_xml: Iterable[str]
) -> None:
    file_system, folder = open_location(uri)
    file_system.create_dir(folder)
    # Readers skip dot-prefixed files, so they never see partial output from a failed attempt.
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    with (
        file_system.open_output_stream(temp_path) as stream,
        zipfile.ZipFile(stream, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive,
    ):
        for path, content in _build_static_parts(file_name).items():
            archive.writestr(path, content)
        with archive.open("xl/worksheets/sheet1.xml", "w", force_zip64=True) as sheet:
            sheet.write(
                f'<worksheet xmlns="{_MAIN_NS}"><sheetData>{header_xml}'.encode()
            )
            sheet.writelines(map(str.encode, rows_xml))
            sheet.write(b"</sheetData></worksheet>")
    file_system.move(temp_path, f"{folder}/{file_name}")


def _build_static_parts(file_name: str) -> dict[str, str]:
    workbook_type = _WORKBOOK_CONTENT_TYPES[
        "xlsm" if file_name.lower().endswith(".xlsm") else "xlsx"
    ]
    content_types_xml = f"""<Types xmlns="{_PACKAGE_NS}/content-types">
    <Default Extension="rels" ContentType="{_RELATIONSHIPS_CONTENT_TYPE}"/>
    <Override PartName="/xl/workbook.xml" ContentType="{workbook_type}"/>
    <Override PartName="/xl/styles.xml" ContentType="{_SPREADSHEET_MIME_PREFIX}.styles+xml"/>
    <Override PartName="/xl/worksheets/sheet1.xml" ContentType="{_SPREADSHEET_MIME_PREFIX}.worksheet+xml"/>
    </Types>"""
    return {
        "[Content_Types].xml": content_types_xml,
        "_rels/.rels": _relationships_xml(officeDocument="xl/workbook.xml"),
        "xl/workbook.xml": _WORKBOOK_XML,
        "xl/_rels/workbook.xml.rels": _relationships_xml(
            worksheet="worksheets/sheet1.xml", styles="styles.xml"
        ),
        "xl/styles.xml": _STYLES_XML,
    }


def _relationships_xml(**targets: str) -> str:
    relationships = "".join(
        f'<Relationship Id="{rel_type}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_type, target in targets.items()
    )
    return f'<Relationships xmlns="{_PACKAGE_NS}/relationships">{relationships}</Relationships>'
