"""Extract raw cells from named columns of an xlsx file. Type casting happens later in Spark."""

from __future__ import annotations

import io
import posixpath
import zipfile
from collections.abc import Iterator, Mapping, Sequence
from xml.etree import ElementTree

from stockwright.session import register_pickle_by_value

register_pickle_by_value(__name__)

# A full sheet with ten columns is less than half this size when uncompressed.
MAX_UNPACKED_BYTES = 1024**3

# (type, raw text), where type is "number", "text" or "error". A blank cell is None.
Cell = tuple[str, str]
# (status, missing columns, data rows), where each data row is (row number, cells).
Sheet = tuple[str, list[str], list[tuple[int, list[Cell | None]]]]


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the relationship targets of ``part``, keyed by ID and by last type URI segment."""
    folder, name = posixpath.split(part)
    targets = {}
    for rel in ElementTree.XML(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[rel.attrib["Type"].rpartition("/")[2]] = (
            target
        )
    return targets


def _children(element: ElementTree.Element, name: str) -> list[ElementTree.Element]:
    """Find children by name in any namespace. An XPath search would cost more than the parsing."""
    return [child for child in element if child.tag.rpartition("}")[2] == name]


def _extract_text(item: ElementTree.Element) -> str:
    parts = [item, *_children(item, "r")]
    return "".join([t.text or "" for part in parts for t in _children(part, "t")])


def _iter_shared_strings(source: io.IOBase) -> Iterator[str]:
    for _, item in ElementTree.iterparse(source):
        if item.tag.rpartition("}")[2] == "si":
            yield _extract_text(item)
            item.clear()


def _cell(element: ElementTree.Element, shared_strings: Sequence[str]) -> Cell | None:
    cell_type = element.get("t", "n")
    if cell_type == "inlineStr":
        items = _children(element, "is")
        return ("text", _extract_text(items[0])) if items else None
    values = _children(element, "v")
    value = values[0].text if values else None
    if not value:
        return None
    if cell_type == "s":
        return "text", shared_strings[int(value)]
    if cell_type == "b":
        return "text", "FALSE" if value == "0" else "TRUE"
    if cell_type == "d":
        return "text", value.partition("T")[0]
    return {"n": "number", "e": "error"}.get(cell_type, "text"), value


def _next_column(letters: str) -> str:
    stem = letters.rstrip("Z")
    return (stem[:-1] + chr(ord(stem[-1]) + 1) if stem else "A") + "A" * (
        len(letters) - len(stem)
    )


def _iter_rows(
    source: io.IOBase, shared_strings: Sequence[str]
) -> Iterator[tuple[int, dict[str, Cell]]]:
    """Yield each row's number and non-blank cells by column letter, inferring omitted positions."""
    row_number = 0
    for _, row in ElementTree.iterparse(source):
        if row.tag.rpartition("}")[2] == "row":
            row_number = int(row.get("r", row_number + 1))
            letters = ""
            cells = {}
            if not 0 < row_number < 2**31:
                raise ValueError(f"No sheet has a row {row_number}")
            for element in _children(row, "c"):
                letters = element.get("r", "").rstrip("0123456789") or _next_column(
                    letters
                )
                if cell := _cell(element, shared_strings):
                    cells[letters] = cell
            row.clear()
            yield row_number, cells


def _parse_sheet(
    source: io.IOBase, shared_strings: Sequence[str], columns: Sequence[str]
) -> Sheet:
    letter_by_header: dict[str, str] = {}
    rows = []
    for row_number, cells in _iter_rows(source, shared_strings):
        if row_number == 1:
            letter_by_header = {
                text: letter for letter, (_, text) in reversed(cells.items())
            }
        elif any(
            selected_cells := [
                cells.get(letter_by_header.get(column)) for column in columns
            ]
        ):
            rows.append((row_number, selected_cells))
    missing = sorted(set(columns) - set(letter_by_header))
    return ("missing_column", missing, []) if missing else ("ok", [], rows)


def read_sheets(
    content: bytes,
    columns_by_sheet: Mapping[str, Sequence[str]],
    max_unpacked: int = MAX_UNPACKED_BYTES,
) -> dict[str, Sheet]:
    """Read the requested sheets and columns, using row 1 as the header.

    Uploads are arbitrary bytes and each decompressor raises its own errors, so any failure is
    reported with the status "unreadable". Files that would exceed ``max_unpacked`` bytes get the
    same status without being decompressed. The xlsx format limits a sheet to 1,048,576 rows.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            # A zip member is never decompressed beyond its declared size.
            if sum(member.file_size for member in archive.infolist()) > max_unpacked:
                raise zipfile.LargeZipFile("The members would not fit in a task")
            if archive.testzip():
                raise zipfile.BadZipFile("A member fails its checksum")
            workbook = _read_relationships(archive, "")["officeDocument"]
            parts = _read_relationships(archive, workbook)
            shared_strings = []
            if "sharedStrings" in parts:
                with archive.open(parts["sharedStrings"]) as source:
                    shared_strings = list(_iter_shared_strings(source))
            sheets: dict[str, Sheet] = dict.fromkeys(
                columns_by_sheet, ("missing_sheet", [], [])
            )
            for entry in ElementTree.XML(archive.read(workbook)).iterfind(
                "{*}sheets/{*}sheet"
            ):
                attributes = {
                    key.rpartition("}")[2]: value for key, value in entry.items()
                }
                if (name := attributes["name"]) in columns_by_sheet:
                    with archive.open(parts[attributes["id"]]) as source:
                        sheets[name] = _parse_sheet(
                            source, shared_strings, columns_by_sheet[name]
                        )
            return sheets
    except Exception:
        return dict.fromkeys(columns_by_sheet, ("unreadable", [], []))
