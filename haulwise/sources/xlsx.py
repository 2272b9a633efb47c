"""Writing tables as spreadsheet workbooks (.xlsx) from the executors.

The ``xlsx`` Python data source writes one workbook per partition and goes on in a new
workbook when a sheet reaches the format's row limit.  Files go to any filesystem that
pyarrow can open (local, HDFS, object stores).
"""

from __future__ import annotations

import datetime as dt
import re
import sys
import zipfile
from xml.sax.saxutils import escape

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage
from pyspark.sql.types import StructType

MAX_SHEET_ROWS = 1_048_576  # rows per worksheet in the xlsx format, header included
MAX_SHEET_NAME = 31  # characters in a sheet name; longer names are cut
EXCEL_EPOCH = dt.datetime(1899, 12, 30)

_NS_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_NS_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_NS_PKG_REL = "http://schemas.openxmlformats.org/package/2006/relationships"


def _column_letters(n: int) -> str:
    out = ""
    while n:
        n, r = divmod(n - 1, 26)
        out = chr(65 + r) + out
    return out


_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    '<Override PartName="/xl/worksheets/sheet1.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
    '<Override PartName="/xl/styles.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.styles+xml"/>'
    "</Types>"
)
_ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    f'<Relationships xmlns="{_NS_PKG_REL}">'
    '<Relationship Id="rId1" '
    'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" '
    'Target="xl/workbook.xml"/></Relationships>'
)
_WORKBOOK_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    f'<Relationships xmlns="{_NS_PKG_REL}">'
    '<Relationship Id="rId1" '
    'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
    'Target="worksheets/sheet1.xml"/>'
    '<Relationship Id="rId2" '
    'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/styles" '
    'Target="styles.xml"/></Relationships>'
)
# Style 1 shows a date, style 2 a date and time.
_STYLES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    f'<styleSheet xmlns="{_NS_MAIN}">'
    '<numFmts count="1"><numFmt numFmtId="164" formatCode="yyyy-mm-dd hh:mm:ss"/></numFmts>'
    '<fonts count="1"><font/></fonts><fills count="1"><fill/></fills>'
    '<borders count="1"><border/></borders><cellStyleXfs count="1"><xf/></cellStyleXfs>'
    '<cellXfs count="3"><xf/><xf numFmtId="14" applyNumberFormat="1"/>'
    '<xf numFmtId="164" applyNumberFormat="1"/></cellXfs></styleSheet>'
)


def _workbook_xml(sheet: str) -> str:
    return (
        '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
        f'<workbook xmlns="{_NS_MAIN}" xmlns:r="{_NS_REL}">'
        f'<sheets><sheet name="{escape(sheet, {chr(34): "&quot;"})}" sheetId="1" r:id="rId1"/></sheets></workbook>'
    )


_XML_BAD = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f]")


def _cell(ref: str, value) -> str:
    if value is None:
        return ""
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        if isinstance(value, float) and (value != value or value in (float("inf"), float("-inf"))):
            return f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>'
        return f'<c r="{ref}"><v>{value!r}</v></c>'
    if isinstance(value, dt.datetime):
        serial = (value - EXCEL_EPOCH) / dt.timedelta(days=1)
        return f'<c r="{ref}" s="2"><v>{serial!r}</v></c>'
    if isinstance(value, dt.date):
        serial = (dt.datetime(value.year, value.month, value.day) - EXCEL_EPOCH).days
        return f'<c r="{ref}" s="1"><v>{serial}</v></c>'
    text = _XML_BAD.sub("", str(value))
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(text)}</t></is></c>'


def write_workbook(out, sheet: str, header: list[str], rows) -> int:
    """Write an xlsx file with one sheet (a header row, then ``rows``) to the
    binary stream ``out``; the sheet XML is streamed row by row.  Returns the
    number of data rows."""
    letters = [_column_letters(i + 1) for i in range(len(header))]
    n = 0
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("[Content_Types].xml", _CONTENT_TYPES)
        zf.writestr("_rels/.rels", _ROOT_RELS)
        zf.writestr("xl/workbook.xml", _workbook_xml(sheet))
        zf.writestr("xl/_rels/workbook.xml.rels", _WORKBOOK_RELS)
        zf.writestr("xl/styles.xml", _STYLES)
        with zf.open("xl/worksheets/sheet1.xml", "w", force_zip64=True) as fh:
            head = f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><worksheet xmlns="{_NS_MAIN}"><sheetData>'
            fh.write(head.encode())
            fh.write(('<row r="1">' + "".join(_cell(f"{c}1", h) for c, h in zip(letters, header)) + "</row>").encode())
            for i, row in enumerate(rows, start=2):
                fh.write((f'<row r="{i}">' + "".join(_cell(f"{c}{i}", v) for c, v in zip(letters, row)) + "</row>").encode())
                n += 1
            fh.write(b"</sheetData></worksheet>")
    return n


class _Written(WriterCommitMessage):
    def __init__(self, files: list[tuple[str, int]]):
        self.files = files


class XlsxWriter(DataSourceWriter):
    def __init__(self, options: dict, schema: StructType):
        self.path = options["path"].rstrip("/")
        self.sheet = options.get("sheet", "Sheet1")
        self.prefix = options.get("prefix", "part")
        self.max_rows = int(options.get("maxRowsPerSheet", MAX_SHEET_ROWS - 1))
        self.header = [f.name for f in schema.fields]

    def _put(self, name: str, rows) -> int:
        """Stream one workbook of ``rows`` straight to ``path/name`` (the zip
        writer supports output streams that cannot seek)."""
        from pyarrow import fs as pafs

        filesystem, root = pafs.FileSystem.from_uri(self.path)
        filesystem.create_dir(root, recursive=True)
        with filesystem.open_output_stream(f"{root}/{name}") as out:
            return write_workbook(out, self.sheet, self.header, rows)

    def write(self, iterator) -> _Written:
        import itertools

        from pyspark import TaskContext

        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx else 0
        rows = (tuple(r) for r in iterator)
        files, index = [], 0
        while True:
            first = next(rows, None)
            if first is None and files:
                break
            chunk = itertools.chain([] if first is None else [first], itertools.islice(rows, self.max_rows - 1))
            name = f"{self.prefix}-{part:05d}-{index:03d}.xlsx"
            files.append((name, self._put(name, chunk)))
            index += 1
            if first is None:
                break
        return _Written(files)


class XlsxDataSource(DataSource):
    """``df.write.format("xlsx").option("path", dir).option("sheet", name).mode("append").save()``."""

    @classmethod
    def name(cls) -> str:
        return "xlsx"

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceWriter:
        return XlsxWriter(self.options, schema)


def register(spark: SparkSession) -> None:
    """Make the ``xlsx`` format available to ``DataFrame.write`` in this session."""
    # The writer travels inside the task, so executors need not have this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(XlsxDataSource)


def export_table(df: DataFrame, out_dir: str, sheet: str, rows_per_workbook: int | None = None) -> None:
    """Write ``df`` as workbooks with a header row under ``out_dir``.

    Each partition becomes a workbook, or several beyond the row limit of a sheet.
    """
    register(df.sparkSession)
    writer = df.write.format("xlsx").mode("append").option("path", out_dir).option("sheet", sheet[:MAX_SHEET_NAME])
    if rows_per_workbook:
        writer = writer.option("maxRowsPerSheet", str(rows_per_workbook))
    writer.save()
