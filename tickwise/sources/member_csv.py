"""Uploaded member CSV files, parsed where they are stored.

Each upload is one row holding a whole UTF-8 CSV text. Files are parsed inside
the tasks that hold them (``mapInPandas`` over Arrow batches of upload rows),
with Python's standard CSV reader: quoted fields with doubled quotes, embedded
commas and line breaks, either line end, and a leading byte-order mark.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_RAW_SCHEMA = "upload_id bigint, row_no int, keys array<string>, vals array<string>"


def _parse_file(upload_id: int, content: str) -> list[tuple]:
    text = content[1:] if content.startswith("\ufeff") else content
    reader = csv.reader(io.StringIO(text, newline=""))
    header = next(reader, None)
    if header is None:
        return []
    names = [h.lower().strip() for h in header]
    out = []
    row_no = 0
    for row in reader:
        if not row:
            continue
        row_no += 1
        fields: dict[str, str] = {}
        for i, name in enumerate(names):
            if not name:
                continue
            fields[name] = (row[i] if i < len(row) else "").strip()
        out.append((upload_id, row_no, list(fields.keys()), list(fields.values())))
    return out


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    csv.field_size_limit(sys.maxsize)  # a field may be as long as its file
    for batch in batches:
        for upload_id, content in zip(batch["upload_id"], batch["content"]):
            yield pd.DataFrame(_parse_file(int(upload_id), content or ""), columns=["upload_id", "row_no", "keys", "vals"])


def read_member_csv(uploads: DataFrame) -> DataFrame:
    """One row per CSV data line: upload id, 1-based row number and a map of normalised header to value.

    Header names are lower-cased and stripped; values are stripped; a missing
    value is the empty string; columns with an empty header are left out.
    """
    raw = uploads.select("upload_id", "content").mapInPandas(_parse_batches, _RAW_SCHEMA)
    return raw.select("upload_id", "row_no", F.map_from_arrays("keys", "vals").alias("fields"))
