"""Scans byte ranges of an XML file to locate tags and comments without parsing it.

Each code unit is mapped to one byte, preserving ASCII values, so the same patterns work for UTF-8,
ISO-8859-1 and UTF-16. Scan results are provisional until the parser validates them.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa

# Opening and closing delimiters of sections where tags are literal text. "" means regular content.
SECTION_DELIMITERS = {"": "", "<!--": "-->", "<![CDATA[": "]]>", "<?": "?>"}

_WIDE_ENCODINGS = {
    b"\xff\xfe": "utf-16-le",
    b"<\x00": "utf-16-le",
    b"\xfe\xff": "utf-16-be",
    b"\x00<": "utf-16-be",
}
_PROBE_BYTES = 64 << 10
_OVERLAP_BYTES = 2 << 10
_SECTION_START = re.compile(rb"<!--|<!\[CDATA\[|<\?")
_EMPTY_TAG = re.compile(rb"""<(?:[^<>"'/]++|"[^<"]*+"|'[^<']*+')++/>""")
# Before the root, quotes occur only around DOCTYPE literals.
_PROLOG_TOKEN = re.compile(rb"""<!--|<\?|<!|<|"|'""")


def start_tag_pattern(name: str) -> re.Pattern[bytes]:
    """Compile a regex for the beginning of a `name` start tag, allowing any non-ASCII encoding."""
    ascii_parts = map(re.escape, re.split(r"[^\x00-\x7f]+", name))
    return re.compile(("<(" + r"[\x80-\xff]+".join(ascii_parts) + r")[\s/>]").encode())


class MarkupFile:
    """An open XML file. All offsets are in bytes."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self.size = file.size()
        self._encoding = _WIDE_ENCODINGS.get(self.read(0, 2), "ascii")
        self.width = len(self.encode("<"))

    def read(self, start: int, end: int) -> bytes:
        return self._file.read_at(min(end, self.size) - start, start)

    def encode(self, markup: str) -> bytes:
        """Encode ASCII text in the file's encoding."""
        return markup.encode(self._encoding)

    def _units(self, start: int, end: int) -> bytes:
        data = self.read(start, end)
        if self.width == 1:
            return data
        dtype = "<u2" if self._encoding.endswith("le") else ">u2"
        code_units = np.frombuffer(data, dtype, len(data) // 2)
        return np.minimum(code_units, 0xFF).astype(np.uint8).tobytes()

    def find(
        self, pattern: re.Pattern[bytes], start: int, end: int
    ) -> tuple[int, re.Match] | None:
        """Return the first `(offset, match)` starting in a range. Reads chunks to bound memory."""
        for chunk_start in range(start, end, _PROBE_BYTES):
            chunk_end = min(chunk_start + _PROBE_BYTES, end)
            match = pattern.search(self._units(chunk_start, chunk_end + _OVERLAP_BYTES))
            if (
                match
                and (offset := chunk_start + match.start() * self.width) < chunk_end
            ):
                return offset, match
        return None

    def root_offset(self) -> int | None:
        """Return the root's offset after a prolog of any length, or None if there is no root."""
        position = 0
        while found := self.find(_PROLOG_TOKEN, position, self.size):
            offset, token = found[0], found[1][0].decode()
            if token == "<":
                return offset
            position = offset + len(self.encode(token))
            if token != "<!":
                end_delimiter = SECTION_DELIMITERS.get(token, token)
                found = self.find(
                    re.compile(re.escape(end_delimiter).encode()), position, self.size
                )
                position = (
                    found[0] + len(self.encode(end_delimiter)) if found else self.size
                )
        return None

    def skim(self, start: int, end: int, section: str) -> tuple[str, int]:
        """Scan a range starting in `section` and return its end section and net depth change."""
        text = self._units(start, end)
        position = 0
        depth_delta = 0
        while (
            position := text.find(SECTION_DELIMITERS[section].encode(), position)
        ) >= 0:
            section_match = _SECTION_START.search(text, position)
            content_span = position, (
                section_match.start() if section_match else len(text)
            )
            depth_delta += text.count(b"<", *content_span) - 2 * text.count(
                b"</", *content_span
            )
            depth_delta -= len(_EMPTY_TAG.findall(text, *content_span))
            if not section_match:
                return "", depth_delta
            section = section_match[0].decode()
            position = section_match.end()
        return section, depth_delta
