"""Reading branch ``.xlsx`` workbooks into export rows.

Workbooks come from a folder or from a table with their bytes, and many are
decoded side by side, each by one task.  A file that is cut short or no workbook
is told by name and stops no other.  An ``.xlsx`` file is a zip of
XML parts; the decoder reads the sheet list, the shared-string table and each
sheet's rows (streamed with ``iterparse``), and emits one row per spreadsheet
row after the header with every cell as text, exactly as ``export_rows`` holds
them.  Typing and validation then happen in :mod:`tillroll.sources.exports`.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from decimal import Decimal, InvalidOperation
from xml.etree import ElementTree

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from tillroll import schema

# Header text of each exported column, mapped to the export-row field.
HEADER_FIELDS = {
    "Invoice": "invoice",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "Price": "price",
    "Customer ID": "customer_id",
    "Country": "country",
}

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
DOC_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
FIELDS = [f.name for f in schema.EXPORT_ROWS.fields]
ARROW = {"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_()}
#: What a file that is cut short or no workbook raises: no zip file, a broken or missing part, a reference to nowhere.
UNREADABLE = (zipfile.BadZipFile, zlib.error, EOFError, ElementTree.ParseError, KeyError, IndexError, ValueError, NotImplementedError, RuntimeError)
CELL_REF = re.compile(r"([A-Z]+)(\d+)")


def _column_index(letters: str) -> int:
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - ord("A") + 1)
    return index - 1


def _text(node) -> str:
    """A text, put together from its formatted runs; reading aids beside it don't count."""
    runs = [node, *node.findall(f"{MAIN}r")]
    return "".join(t.text or "" for run in runs for t in run.findall(f"{MAIN}t"))


def plain_number(text: str) -> str:
    """A stored number as a plain decimal of at most 15 significant digits, which is what a spreadsheet shows."""
    try:
        number = Decimal(f"{float(text):.15g}")
    except (ValueError, InvalidOperation):
        return text
    if not number.is_finite():
        return text
    plain = f"{number:f}"
    plain = plain.rstrip("0").rstrip(".") if "." in plain else plain
    return "0" if plain == "-0" else plain


def _sheets(book: zipfile.ZipFile) -> list[tuple[str, str]]:
    rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{PKG_REL}Relationship")}
    workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
    out = []
    for sheet in workbook.iter(f"{MAIN}sheet"):
        target = targets[sheet.get(f"{DOC_REL}id")]
        part = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        out.append((sheet.get("name"), part))
    return out


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    root = ElementTree.fromstring(book.read("xl/sharedStrings.xml"))
    return [_text(si) for si in root.iter(f"{MAIN}si")]


def _cell_value(cell, strings: list[str]) -> str | None:
    kind = cell.get("t")
    if kind == "inlineStr":
        node = cell.find(f"{MAIN}is")
        return _text(node) if node is not None else None
    value = cell.find(f"{MAIN}v")
    if value is None or value.text is None:
        return None
    if kind == "s":
        return strings[int(value.text)]
    return plain_number(value.text) if kind in (None, "n") else value.text


def _sheet_rows(book: zipfile.ZipFile, part: str, strings: list[str]) -> Iterator[tuple[int, dict[int, str]]]:
    with book.open(part) as fh:
        number = 0
        for _, node in ElementTree.iterparse(fh):
            if node.tag != f"{MAIN}row":
                continue
            number = int(node.get("r") or number + 1)
            cells = {}
            for position, cell in enumerate(node.iter(f"{MAIN}c")):
                ref = cell.get("r")
                col = _column_index(CELL_REF.match(ref).group(1)) if ref else position
                cells[col] = _cell_value(cell, strings) or None
            yield number, cells
            node.clear()


def decode_workbook(content: bytes, name: str) -> list[tuple]:
    """Rows (file, sheet, row_number, eight cells) of every sheet below row 1, which names the columns."""
    out = []
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        strings = _shared_strings(book)
        for sheet, part in _sheets(book):
            columns = {}
            for number, cells in _sheet_rows(book, part, strings):
                if number == 1:
                    columns = {i: HEADER_FIELDS.get((v or "").strip()) for i, v in cells.items()}
                    continue
                values = {f: None for f in FIELDS[3:]}
                for i, v in cells.items():
                    field = columns.get(i)
                    if field:
                        values[field] = v
                out.append((name, sheet, number, *[values[f] for f in FIELDS[3:]]))
    return out


def _relative(path: str, base: str) -> str:
    base = base.rstrip("/") + "/"
    plain = re.sub(r"^file:(//)?", "", path)
    plain_base = re.sub(r"^file:(//)?", "", base)
    return plain[len(plain_base):] if plain.startswith(plain_base) else path


#: A row of a sheet, or, without a sheet, a file and whether it could be read.
DECODED = StructType([*schema.EXPORT_ROWS.fields, StructField("readable", BooleanType())])


def decode_files(files: DataFrame) -> DataFrame:
    """Every sheet row of every workbook in ``files`` (file, content), and one row that tells how each file fared.

    Decoding costs far more than moving the files, so they are dealt over all tasks first, even if the table that
    holds them has few parts.
    """
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                try:
                    rows, readable = decode_workbook(content.as_py() or b"", name), True
                except UNREADABLE:
                    rows, readable = [], False
                rows = [(*row, None) for row in rows] + [(name, *[None] * 10, readable)]
                columns = zip(zip(*rows, strict=True), DECODED.fields, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(x, ARROW[f.dataType.typeName()]) for x, f in columns], DECODED.names)

    return files.select("file", "content").repartition(tasks, "file").mapInArrow(decode, DECODED)


def sheet_rows(decoded: DataFrame) -> DataFrame:
    """The export rows of :func:`decode_files` that hold a value."""
    return decoded.where(F.col("sheet").isNotNull() & F.coalesce(*FIELDS[3:]).isNotNull()).select(*FIELDS)


def file_states(decoded: DataFrame) -> DataFrame:
    """file and readable of every workbook."""
    return decoded.where(F.col("sheet").isNull()).select("file", "readable")


def read_workbooks(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """Every sheet row of every workbook under ``folder`` as an export row.

    ``file`` is the workbook path relative to ``folder`` (for example
    ``branch001/sales_2024_05.xlsx``).
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(folder).select("path", "content"))
    base = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder).toUri().getPath()

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for path, content in zip(batch["path"], batch["content"]):
                rows.extend(decode_workbook(bytes(content), _relative(path, base)))
            yield pd.DataFrame(rows, columns=FIELDS).astype({"row_number": "int64"})

    return files.mapInPandas(decode, schema=schema.EXPORT_ROWS)
