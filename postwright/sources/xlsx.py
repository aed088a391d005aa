"""Read a workbook's first worksheet with the standard library, since Spark has no built-in xlsx reader."""

import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import BinaryIO
from xml.etree import ElementTree

# Exceptions that can be raised while parsing a corrupt, encrypted or non-xlsx file.
UNREADABLE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

_ESCAPED_CHARACTER = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")

_CHUNK_BYTES = 1 << 14


def _iter_elements(
    package: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Yield sibling elements with the given tag, in any namespace, removing each from the tree once fully parsed."""
    builder, parent = ElementTree.TreeBuilder(), None
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with package.open(part) as stream:
        for chunk in chain(iter(partial(stream.read, _CHUNK_BYTES), b""), [None]):
            if chunk:
                parser.feed(chunk)
            else:
                parser.close()
            parent = document.find(f".//{{*}}{tag}/..") if parent is None else parent
            if parent is not None:
                completed = parent[: -1 if chunk else None]
                del parent[: len(completed)]
                yield from (
                    element
                    for element in completed
                    if element.tag.rpartition("}")[2] == tag
                )


def _read_relationships(package: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the target paths of a part's relationships, keyed by both relationship id and type."""
    folder, name = posixpath.split(part)
    targets = {}
    for rel in _iter_elements(
        package, posixpath.join(folder, "_rels", f"{name}.rels"), "Relationship"
    ):
        target = posixpath.normpath(
            posixpath.join("/", folder, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.get("Type", ""))] = (
            target
        )
    return targets


def _extract_text(item: ElementTree.Element) -> str:
    """Return the plain or rich text of a string item, excluding phonetic hints."""
    namespace = item.tag[: item.tag.rfind("}") + 1]
    text = "".join(
        run.findtext(f"{namespace}t", "")
        for run in (item, *item.findall(f"{namespace}r"))
    )
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _cell_value(cell: ElementTree.Element, namespace: str) -> str | int:
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        return "".join(map(_extract_text, cell.findall(f"{namespace}is")))
    value = cell.findtext(f"{namespace}v", "")
    if value and cell_type == "s":
        return int(value)
    if value and cell_type == "b":
        return str(value == "1")
    if value and cell_type == "n" and not value.lstrip("-").isdigit():
        number = float(value)
        return str(int(number) if number.is_integer() else number)
    return value


def _column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789").upper():
        number = 26 * number + ord(letter) - ord("A") + 1
    return number


class Workbook:
    """A streaming xlsx reader that never loads all rows or all shared strings into memory."""

    def __init__(self, archive: BinaryIO):
        self._package = zipfile.ZipFile(archive)
        workbook_part = _read_relationships(self._package, "")["officeDocument"]
        relationships = _read_relationships(self._package, workbook_part)
        sheet_parts = [
            relationships[rel_id]
            for sheet in _iter_elements(self._package, workbook_part, "sheet")
            for attribute, rel_id in sheet.attrib.items()
            if attribute.endswith("}id")
        ]
        self._first_tab = sheet_parts[0]
        self._strings = relationships.get("sharedStrings", "xl/sharedStrings.xml")

    def shared_strings(self) -> Iterator[str]:
        """Yield the shared strings in order. Cells reference them by 0-based index."""
        if self._strings in self._package.namelist():
            yield from map(
                _extract_text, _iter_elements(self._package, self._strings, "si")
            )

    def rows(self) -> Iterator[tuple[int, dict[int, str | int]]]:
        """Yield (row number, cells by column number) for each row stored in the first worksheet. Both are 1-based.

        A cell value is either its text or a shared string index.
        """
        row_number = 0
        for row in _iter_elements(self._package, self._first_tab, "row"):
            row_number = int(row.get("r", row_number + 1))
            cells = {}
            column = 0
            namespace = row.tag.removesuffix("row")
            for cell in row.findall(f"{namespace}c"):
                column = _column_number(cell.get("r", "")) or column + 1
                cells[column] = _cell_value(cell, namespace)
            yield row_number, cells
