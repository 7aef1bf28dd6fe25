"""Text and images of one PDF file, in the order in which its pages draw them.

Reads files with classic cross-reference tables, single-byte fonts and streams
that are plain or Flate-compressed.  Text in other encodings, rotated text and
text inside form objects are left out.
"""

from __future__ import annotations

import re
import sys
import zlib
from collections.abc import Iterator

from pyspark import cloudpickle

# Workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOKEN = re.compile(rb"(?:[\s\0]|%[^\r\n]*[\r\n])*(<<|>>|[\[\](]|/[^\s\0()<>\[\]{}/%]*"
                   rb"|<[0-9A-Fa-f\s]*>|[^\s\0()<>\[\]/%]+)")
NUMBER = re.compile(rb"[+-]?(?:\d+\.?\d*|\.\d+)")
STRING_PART = re.compile(rb"[^()\\]+|\\(\r\n|[0-7]{1,3}|.)|[()]", re.S)
ESCAPED = {b"n": b"\n", b"r": b"\r", b"t": b"\t", b"b": b"\b", b"f": b"\f", b"\n": b"", b"\r": b"", b"\r\n": b""}
CONSTANTS = {b"true": True, b"false": False, b"null": None}
IDENTITY = (1, 0, 0, 1, 0, 0)
#: A gap in a text array that stands for a space, in thousandths of the font size.
SPACE = 200
#: Width of characters that a font gives no width for, in thousandths of its size.
USUAL_WIDTH = 500
#: What a damaged file can raise while it is read.
DAMAGE = (ValueError, KeyError, TypeError, IndexError, AttributeError, zlib.error)


class Reference(int):
    """The number of an object elsewhere in the file."""


def _string(data: bytes, at: int) -> tuple[bytes, int]:
    """The literal string whose text begins at ``at``, and where it ends."""
    depth, text = 1, bytearray()
    for part in STRING_PART.finditer(data, at):
        depth += {b"(": 1, b")": -1}.get(part[0], 0)
        if not depth:
            return bytes(text), part.end()
        if part[1] is None:
            text += part[0]
        elif part[1].isdigit() and part[1] < b"8":
            text.append(int(part[1], 8) & 255)
        else:
            text += ESCAPED.get(part[1], part[1])
    return bytes(text), len(data)


def operations(data: bytes, at: int = 0) -> Iterator[tuple[bytes, list, int]]:
    """Each operator from ``at`` on, the values before it, and where it ends.

    Names come as str, strings as bytes, numbers as float.
    """
    open_values = [[]]
    while at < len(data):
        found = TOKEN.match(data, at)
        if not found:
            at += 1
            continue
        token, at = found[1], found.end()
        if token in (b"[", b"<<"):
            open_values.append([])
            continue
        if token == b"(":
            value, at = _string(data, at)
        elif token in (b"]", b">>"):
            if len(open_values) == 1:
                continue
            value = open_values.pop()
            if token == b">>":
                value = dict(zip(value[::2], value[1::2]))
        elif token[:1] == b"/":
            value = token[1:].decode("latin-1")
        elif token[:1] == b"<":
            digits = b"".join(token[1:-1].split()).decode()
            value = bytes.fromhex(digits + "0" * (len(digits) % 2))
        elif NUMBER.fullmatch(token):
            value = float(token)
        elif token in CONSTANTS:
            value = CONSTANTS[token]
        elif token == b"R" and len(open_values[-1]) > 1:
            value = Reference(open_values[-1][-2])
            del open_values[-1][-2:]
        elif len(open_values) == 1:
            yield token, open_values[0], at
            open_values = [[]]
            continue
        else:
            continue
        open_values[-1].append(value)


class PdfFile:
    """The objects of a file, each in its latest revision."""

    def __init__(self, data: bytes):
        self.data, self.places, self.root, self.fonts = data, {}, None, {}
        table, seen = int(re.findall(rb"startxref\s+(\d+)", data)[-1]), set()
        while table is not None and table not in seen:
            seen.add(table)
            trailer = self._read_table(table)
            self.root = self.root or trailer["Root"]
            table = int(trailer["Prev"]) if "Prev" in trailer else None

    def _read_table(self, at: int) -> dict:
        number = 0
        for word, values, _ in operations(self.data, at):
            if word in (b"n", b"f"):
                if len(values) == 4:  # the first entry of a section follows the section's first number
                    number = int(values[0])
                self.places.setdefault(number, int(values[-2]) if word == b"n" else None)
                number += 1
            elif word == b"startxref":
                return values[0]
        raise ValueError("no trailer")

    def _object(self, reference: int) -> tuple[object, int]:
        """An object's value and, if it has a stream, where that begins."""
        place = self.places.get(reference)
        if place is not None:
            for word, values, end in operations(self.data, place):
                if word != b"obj":
                    return (values or [None])[0], end
        return None, 0

    def value(self, item):
        """``item`` itself, or the object that it refers to."""
        return self._object(item)[0] if isinstance(item, Reference) else item

    def stream(self, reference: Reference) -> bytes:
        about, at = self._object(reference)
        at += 2 if self.data[at:at + 2] == b"\r\n" else 1
        body = self.data[at:at + int(self.value(about["Length"]))]
        filters = self.value(about.get("Filter")) or []
        for name in [filters] if isinstance(filters, str) else filters:
            if name != "FlateDecode":
                raise ValueError(f"filter {name}")
            body = zlib.decompressobj().decompress(body)
        return body

    def pages(self) -> Iterator[dict]:
        """The pages in reading order, with what they inherit."""
        waiting, seen = [(self.value(self.root)["Pages"], {})], set()
        while waiting:
            reference, inherited = waiting.pop()
            node = self.value(reference)
            if reference in seen or not isinstance(node, dict):
                continue
            seen.add(reference)
            if "Kids" in node:
                passed = inherited | {k: node[k] for k in ("MediaBox", "Resources") if k in node}
                waiting += [(kid, passed) for kid in reversed(self.value(node["Kids"]))]
            else:
                yield inherited | node

    def font(self, reference) -> Font:
        if reference not in self.fonts:
            self.fonts[reference] = Font(self, self.value(reference))
        return self.fonts[reference]


class Font:
    """Name, heights, widths and characters of a single-byte font."""

    def __init__(self, file: PdfFile, font: dict):
        about = file.value(font.get("FontDescriptor")) or {}
        self.name = font["BaseFont"].split("+")[-1]
        self.ascent, self.descent = about.get("Ascent", 800) / 1000, about.get("Descent", -200) / 1000
        widths = file.value(font.get("Widths")) or []
        self.widths = dict(enumerate(widths, int(font.get("FirstChar", 0))))
        # Codes that the encoding leaves open are shown as bullets.
        self.characters = {c: bytes([c]).decode("cp1252", "ignore") or "•" for c in range(256)}
        if "ToUnicode" in font:
            self._read_characters(file.stream(font["ToUnicode"]))

    def _read_characters(self, data: bytes) -> None:
        for word, values, _ in operations(data):
            if word == b"endbfchar":
                for code, text in zip(values[::2], values[1::2]):
                    self.characters[code[-1]] = text.decode("utf-16-be")
            elif word == b"endbfrange":
                for first, last, start in zip(values[::3], values[1::3], values[2::3]):
                    for k in range(last[-1] - first[-1] + 1):
                        text = start[k] if isinstance(start, list) else start[:-2] + (
                            int.from_bytes(start[-2:], "big") + k).to_bytes(2, "big")
                        self.characters[first[-1] + k] = text.decode("utf-16-be")

    def width(self, text: bytes) -> float:
        return sum(self.widths.get(code, USUAL_WIDTH) for code in text) / 1000


def _times(a, b) -> tuple:
    """The transformation ``a`` followed by ``b``."""
    return (a[0] * b[0] + a[1] * b[2], a[0] * b[1] + a[1] * b[3], a[2] * b[0] + a[3] * b[2],
            a[2] * b[1] + a[3] * b[3], a[4] * b[0] + a[5] * b[2] + b[4], a[4] * b[1] + a[5] * b[3] + b[5])


def drawn(file: PdfFile, page: dict) -> Iterator[tuple]:
    """(block, type, text, font, size, baseline, x0, y0, x1, y1) of each text and image.

    Type 0 is text, 1 an image.  A text object is a block.  y grows upward.
    """
    resources = file.value(page.get("Resources")) or {}
    fonts, images = (file.value(resources.get(kind)) or {} for kind in ("Font", "XObject"))
    contents = page.get("Contents") or []
    if isinstance(contents, Reference) and isinstance(file.value(contents), list):
        contents = file.value(contents)
    contents = contents if isinstance(contents, list) else [contents]
    view, saved, block = IDENTITY, [], -1
    at = line = IDENTITY
    font, size, leading, between, between_words = None, 0, 0, 0, 0
    for word, values, _ in operations(b"\n".join(map(file.stream, contents))):
        if word == b"q":
            saved.append((view, font, size))
        elif word == b"Q" and saved:
            view, font, size = saved.pop()
        elif word == b"cm":
            view = _times(values, view)
        elif word == b"BT":
            at = line = IDENTITY
            block += 1
        elif word == b"Tf":
            font, size = file.font(fonts[values[0]]), values[1]
        elif word == b"TL":
            leading = values[0]
        elif word == b"Tc":
            between = values[0]
        elif word == b"Tw":
            between_words = values[0]
        elif word == b"Tm":
            at = line = tuple(values)
        elif word in (b"Td", b"TD"):
            leading = -values[1] if word == b"TD" else leading
            at = line = _times((1, 0, 0, 1, *values), line)
        elif word == b"Do" and (file.value(images.get(values[0])) or {}).get("Subtype") == "Image":
            block += 1
            xs, ys = (view[4], view[4] + view[0]), (view[5], view[5] + view[3])
            yield block, 1, None, None, None, None, min(xs), min(ys), max(xs), max(ys)
        elif word in (b"T*", b"'", b'"'):
            at = line = _times((1, 0, 0, 1, 0, -leading), line)
            if word == b'"':
                between_words, between = values[:2]
        if word in (b"Tj", b"TJ", b"'", b'"') and font:
            text, advance = "", 0
            for part in values[-1] if word == b"TJ" else values[-1:]:
                if isinstance(part, bytes):
                    text += "".join(map(font.characters.__getitem__, part))
                    advance += size * font.width(part) + between * len(part) + between_words * part.count(b" ")
                else:
                    text += " " if part < -SPACE and text[-1:].strip() else ""
                    advance -= size * part / 1000
            where = _times(at, view)
            height = size * where[3]
            at = _times((1, 0, 0, 1, advance, 0), at)
            if text and not where[1]:
                yield (block, 0, text, font.name, height, where[5], where[4], where[5] + font.descent * height,
                       where[4] + advance * where[0], where[5] + font.ascent * height)


def page_box(file: PdfFile, page: dict) -> list[float]:
    """Left, lower, right and upper edge; Letter size where the file names none."""
    return [file.value(edge) for edge in file.value(page.get("MediaBox")) or (0, 0, 612, 792)]
