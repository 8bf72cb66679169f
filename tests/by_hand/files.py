"""Reference implementations of ZIP and CSV ingestion, independent of Spark and the csv module."""

import codecs
import hashlib
import io
import math
import re
import unicodedata
import zipfile
from fractions import Fraction

NUMBER_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def split_csv(text: str, delimiter: str) -> list[list[str]]:
    escaped_delimiter = re.escape(delimiter)
    records, fields = [], []
    for match in re.finditer(
        rf'(?:"((?:[^"]+|"")*+)"|([^{escaped_delimiter}\n]*?))({escaped_delimiter}|\r?\n|\Z)',
        text,
    ):
        quoted, unquoted, terminator = match.groups()
        fields.append(unquoted if quoted is None else quoted.replace('""', '"'))
        if terminator != delimiter:
            records += [fields] if fields != [""] or quoted is not None else []
            fields = []
    return records


def detect_dialect(content: bytes) -> dict:
    sample = content[:65_536]
    if not sample or re.search(rb"<html|<!doctype html", sample, re.IGNORECASE):
        return {
            "status": "HTML" if sample else "EMPTY",
            "encoding": None,
            "delimiter": None,
        }
    decoded = codecs.getincrementaldecoder("utf-8")("surrogateescape").decode(
        sample, final=len(sample) < 65_536
    )
    trimmed = re.sub(rb"\A(\r?\n)*", b"", sample.removeprefix(codecs.BOM_UTF8))
    unquoted_header = "".join(trimmed.decode("latin-1").split('"')[::2]).split("\n")[0]
    encoding = "latin-1" if re.search("[\udc80-\udcff]", decoded) else "utf-8-sig"
    return {
        "status": "OK",
        "encoding": encoding,
        "delimiter": max(";,\t|", key=unquoted_header.count),
    }


def parse_csv_bytes(content: bytes) -> list[list[str]]:
    dialect = detect_dialect(content)
    content = content.removeprefix(codecs.BOM_UTF8)
    return (
        split_csv(content.decode(dialect["encoding"], "replace"), dialect["delimiter"])
        if dialect["encoding"]
        else [[]]
    )


def find_coordinate_columns(header: list[str]) -> list[int | None]:
    index_by_name = {
        re.sub(r"[\W_]", "", unicodedata.normalize("NFKD", name).lower()): i
        for i, name in enumerate(header)
    }
    aliases = ("latitude lat latitudeacidente", "longitude lon lng longitudeacidente")
    return [
        next(
            (index_by_name[name] for name in names.split() if name in index_by_name),
            None,
        )
        for names in aliases
    ]


def normalise_coordinate(
    raw: str | None, limit: str, scale: int = 6
) -> tuple[str | None, str | None]:
    """Return the canonical coordinate string and error code, using exact rational arithmetic."""
    text = re.sub("[ \xa0]", "", (raw or "").strip())
    separators = re.findall("[.,]", text)
    text = re.sub("[.,]", lambda match: "." if match[0] == separators[-1] else "", text)
    if not NUMBER_PATTERN.fullmatch(text):
        non_finite = re.fullmatch("[+-]?(nan|inf|infinity)", text, re.IGNORECASE)
        return None, "NOT_FINITE" if non_finite else "UNPARSABLE" if text else "EMPTY"
    if abs(Fraction(text)) > Fraction(limit):
        return None, "OUT_OF_RANGE"
    unscaled = math.floor(abs(Fraction(text)) * 10**scale + Fraction(1, 2))
    int_part, frac_part = divmod(unscaled, 10**scale)
    return (
        "-" * (unscaled > 0 and text[0] == "-")
        + str(int_part)
        + (f".{frac_part:0{scale}}" if scale else ""),
        None,
    )


def members(content: bytes | None) -> list[zipfile.ZipInfo] | None:
    buffer = io.BytesIO(content or b"")
    if not zipfile.is_zipfile(buffer):
        return None
    return [
        entry
        for entry in zipfile.ZipFile(buffer).infolist()
        if not entry.filename.endswith("/")
    ]


def member_choice(download: dict, limit: int = 200 << 20) -> dict:
    entries = members(download["content"])
    csv_entries = [
        entry for entry in entries or [] if entry.filename.lower().endswith(".csv")
    ]
    requested = (download["requested_member"] or "").strip().lower()
    candidates = [
        entry
        for entry, name in ((entry, entry.filename.lower()) for entry in csv_entries)
        if not requested
        or name == requested.replace("\\", "/")
        or name.split("/")[-1] == requested.split("/")[-1]
    ]
    selected = candidates[0] if len(candidates) == 1 else None
    checks = {
        "BAD_NAME": not download["file_name"].lower().endswith(".zip"),
        "EMPTY_FILE": not download["content"],
        "NOT_ZIP": entries is None,
        "NO_CSV": not csv_entries,
        "NOT_FOUND": not candidates,
        "AMBIGUOUS": not selected,
        "EMPTY_CSV": selected and selected.file_size == 0,
        "TOO_LARGE": selected and selected.file_size > limit,
        "OK": True,
    }
    status = next(name for name, applies in checks.items() if applies)
    selected = None if status == "BAD_NAME" else selected
    return download | {
        "status": status,
        "member_path": selected and selected.filename,
        "size_bytes": selected and selected.file_size,
    }


def landed_archives(downloads: list[dict], limit: int = 200 << 20) -> list[dict]:
    """Ingest downloads in chronological order, storing the extracted bytes of accepted ones under ``data``."""
    rows, latest_by_key = [], {}
    for download in sorted(
        downloads, key=lambda row: (row["downloaded_at"], row["download_id"])
    ):
        row = member_choice(download, limit) | dict.fromkeys(
            ("object_key", "size_bytes", "sha256", "encoding")
        )
        rows.append(row)
        if row["status"] != "OK":
            continue
        try:
            data = zipfile.ZipFile(io.BytesIO(row["content"])).read(row["member_path"])
        except zipfile.BadZipFile:
            row["status"] = "DAMAGED"
            continue
        row |= detect_dialect(data)
        if row["status"] == "OK":
            key = "raw/airflow/" + row["member_path"].split("/")[-1]
            latest_by_key.get(key, {})["status"] = "REPLACED"
            row.update(
                status="LANDED",
                object_key=key,
                size_bytes=len(data),
                sha256=hashlib.sha256(data).hexdigest(),
            )
            row["data"], latest_by_key[key] = data, row
    return sorted(rows, key=lambda row: row["download_id"])


def parse_incident_files(
    files: list[dict], columns: tuple[str, ...]
) -> tuple[list[dict], list[dict]]:
    """Parse incident CSV files and return the accepted records and the rejections."""
    records, rejections = [], []
    for file in files:
        text = file["content"].decode("utf-8-sig", "surrogateescape")
        if not file["content"] or re.search("[\udc80-\udcff]", text):
            rejections.append(
                file
                | {"record_no": None, "reason": "NOT_UTF8" if text else "EMPTY_FILE"}
            )
            continue
        header, *data_rows = split_csv(text, ";")
        for record_no, fields in enumerate(data_rows, 1):
            row = dict.fromkeys(columns) | {
                name: value or None for name, value in zip(header, fields)
            }
            row.update(
                file_id=file["file_id"], record_no=record_no, reason="SURPLUS_FIELDS"
            )
            (rejections if len(fields) > len(header) else records).append(row)
    return records, rejections


def _parse_double(text: str | None) -> float | None:
    text = (text or "").strip().replace(",", ".")
    return (
        float(text)
        if NUMBER_PATTERN.fullmatch(text) and math.isfinite(float(text))
        else None
    )


def parse_location_files(files: list[dict]) -> tuple[list[dict], list[dict]]:
    """Parse location CSV files and return the location records and the rejected files."""
    locations, rejections = [], []
    for file in files:
        header, *data_rows = parse_csv_bytes(file["content"])
        if "latitude" in header and "lat" not in header:
            header = [
                name[:3] if name in ("latitude", "longitude") else name
                for name in header
            ]
        if missing := [name for name in ("id", "lat", "lon") if name not in header]:
            reason = detect_dialect(file["content"])["status"].replace(
                "OK", "MISSING_COLUMNS"
            )
            rejections.append(
                file | {"reason": reason, "missing_columns": ",".join(missing)}
            )
            continue
        for record_no, row in enumerate(
            (dict(zip(header, fields)) for fields in data_rows), 1
        ):
            coordinates = {
                axis: _parse_double(row.get(axis)) for axis in ("lat", "lon")
            }
            locations.append(
                {
                    "file_id": file["file_id"],
                    "record_no": record_no,
                    "id": row.get("id") or None,
                }
                | coordinates
            )
    return locations, rejections
