"""Reading fund sheets from files in other forms than UTF-8 CSV.

A landed file is packed as a whole and can't be split, so each is read by one task,
one file at a time.
"""

from __future__ import annotations

import codecs
import csv
import gzip
import io
import json
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

MARKS = [(codecs.BOM_UTF8, "utf-8"), (codecs.BOM_UTF16_LE, "utf-16-le"), (codecs.BOM_UTF16_BE, "utf-16-be")]


def decoded(content: bytes) -> str:
    """The text of a file, unpacked if it is gzip. A byte order mark names the
    encoding; without one it is UTF-8 if valid, else ISO 8859-1."""
    if content[:2] == b"\x1f\x8b":
        content = gzip.decompress(content)
    for mark, encoding in MARKS:
        if content.startswith(mark):
            return content[len(mark):].decode(encoding).replace("\0", "")
    try:
        text = content.decode("utf-8")
    except UnicodeDecodeError:
        text = content.decode("iso-8859-1")
    return text.replace("\0", "")


def json_records(text: str, names: dict[str, int]) -> Iterator[list[str | None]]:
    for line in filter(str.strip, text.split("\n")):
        cells: list[str | None] = [None] * len(names)
        document = json.loads(line)
        if not isinstance(document, dict):
            raise ValueError("a line is not a JSON object")
        for name, value in document.items():
            if name not in names or not isinstance(value, str | None):
                raise ValueError(f"unexpected field {name}")
            cells[names[name]] = value
        yield cells


def csv_records(text: str, width: int) -> Iterator[list[str | None]]:
    csv.field_size_limit(sys.maxsize)
    for cells in csv.reader(io.StringIO(text, newline=""), strict=True):
        if cells:
            if len(cells) != width:
                raise ValueError(f"a record has {len(cells)} fields")
            yield cells


def records(content: bytes, width: int) -> list[list[str | None]]:
    """All records of a file as ``width`` cells each, empty ones None. Raises
    ValueError, OSError or EOFError if any part can't be read."""
    text = decoded(content)
    if text.lstrip().startswith("{"):
        found = json_records(text, {f"_c{i}": i for i in range(width)})
    else:
        try:
            found = list(csv_records(text, width))
        except csv.Error as error:
            raise ValueError(str(error)) from error
    return [[cell or None for cell in cells] for cells in found]


def recovered_records(contents: DataFrame, width: int) -> DataFrame:
    """``(file_path, fields, refusal)`` of ``contents`` (file_path, content): a row
    for each record, or one with the reason why the file can't be read."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["file_path"], batch["content"]):
                try:
                    rows, refusal = records(content.as_py(), width), None
                except (ValueError, OSError, EOFError) as error:
                    rows, refusal = [None], f"{type(error).__name__}: {error}"[:200]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path.as_py()] * len(rows), pa.string()), pa.array(rows, pa.list_(pa.string())),
                     pa.array([refusal] * len(rows), pa.string())], ["file_path", "fields", "refusal"])

    return contents.select("file_path", "content").mapInArrow(run, "file_path string, fields array<string>, refusal string")
