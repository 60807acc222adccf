"""Secrets in texts, also under nested encodings.

A text is scanned for credentials.  Then its encoded parts are unwrapped
(URL and Unicode escapes in place, base64 runs as texts of their own,
compressed data inside them) and every new layer is scanned and unwrapped in
turn, until nothing new appears.  What is found in a layer is mapped back to
the characters of the original text that hold it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlytics.llm.frames import texts

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
ASSIGN_LENGTH = 12

ESCAPE = re.compile(r"(?:%[0-9A-Fa-f]{2})+|\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}|&#[0-9]{1,7};|&#x[0-9A-Fa-f]{1,6};")
BASE64 = re.compile(r"(?:[A-Za-z0-9+/_-]{60,}\r?\n)+[A-Za-z0-9+/_-]{2,}={0,2}|[A-Za-z0-9+/_-]{16,}={0,2}")
# Text without control characters or bytes that are no UTF-8, as long as the shortest secret.
READABLE = re.compile("[^\\x00-\\x08\\x0e-\\x1b\\x7f\\ud800-\\udfff]{16,}")
# How gzip, zlib and zstd data begins.
PACKED = re.compile(rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]|\x28\xb5\x2f\xfd")
# Compressed data is unpacked in parts of this size, and scanned in blocks that share some bytes.
PART = 16 << 20
OVERLAP = 64 << 10
# Characters of base64 runs and escapes, and the longest run of them that is kept in one block.
ENCODED = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-=\r\n%\\&#;"
MAX_RUN = 64 << 20
MASK = "[SECRET]"

Span = tuple[str, int, int]


def scan(text: str) -> list[Span]:
    """(kind, start, end) of the secrets that stand in a text as they are."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= ASSIGN_LENGTH]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return found


class Layer:
    """A decoded text and where each of its characters comes from in its parent."""

    def __init__(self, text: str, parent: Layer | None = None, pieces: list[tuple[int, int, int]] | None = None):
        self.text, self.parent, self.pieces = text, parent, pieces or []
        self.starts = [p[0] for p in self.pieces]

    def _place(self, at: int) -> tuple[int, int]:
        # A piece (start here, start in the parent, end in the parent or 0): 0 marks text copied as it is.
        start, source, end = self.pieces[bisect_right(self.starts, at) - 1]
        return (source, end) if end else (source + at - start, source + at - start + 1)

    def origin(self, start: int, end: int) -> tuple[int, int]:
        """The span of the original text that holds this layer's characters from ``start`` to ``end``."""
        layer = self
        while layer.parent is not None:
            start, end = layer._place(start)[0], layer._place(end - 1)[1]
            layer = layer.parent
        return start, end


def _unescaped(layer: Layer) -> Layer | None:
    """The layer with its URL and Unicode escapes replaced, if it has any."""
    text, out, pieces, size, last = layer.text, [], [], 0, 0
    if "%" not in text and "\\" not in text and "&#" not in text:
        return None

    def add(part: str, source: int, end: int) -> None:
        nonlocal size
        if part:
            pieces.append((size, source, end))
            out.append(part)
            size += len(part)

    for m in ESCAPE.finditer(text):
        add(text[last : m.start()], last, 0)
        last, code = m.end(), m[0]
        if code[0] == "%":
            at = m.start()
            for char in bytes.fromhex(code.replace("%", "")).decode("utf-8", "surrogateescape"):
                width = 3 * len(char.encode("utf-8", "surrogateescape"))
                add("\ufffd" if "\ud800" <= char <= "\udfff" else char, at, at + width)
                at += width
        else:
            value = int(code[3:-1], 16) if code.startswith("&#x") else int(code[2:-1]) if code[0] == "&" else int(code[2:], 16)
            add(chr(value) if value < 0xD800 or 0xDFFF < value < 0x110000 else "\ufffd", m.start(), last)
    if not last:
        return None
    add(text[last:], last, 0)
    return Layer("".join(out), layer, pieces)


def _unpacked_parts(data: memoryview) -> Iterator[bytes]:
    """What gzip, zlib or zstd data unpacks to, as far as it is sound."""
    try:
        if bytes(data[:4]) == b"\x28\xb5\x2f\xfd":
            reader = zstandard.ZstdDecompressor().stream_reader(data)
            while part := reader.read(PART):
                yield part
        else:
            unpack = zlib.decompressobj(wbits=47)
            while part := unpack.decompress(data, PART):
                yield part
                data = unpack.unconsumed_tail
    except (zlib.error, zstandard.ZstdError):
        return


def _unpacked(data: memoryview) -> Iterator[tuple[bytes, bool]]:
    """Blocks of what compressed data unpacks to, and whether a block ends within an encoded run.

    Each block begins with the end of the one before, so that no secret is
    divided.  Blocks end before a run of encoded characters that is still
    open, unless it is longer than MAX_RUN.
    """
    held = b""
    for part in _unpacked_parts(data):
        held += part
        if len(held) < PART:
            continue
        end = len(held.rstrip(ENCODED))
        divided = len(held) - end > MAX_RUN
        if divided:
            end = len(held)
        if end > OVERLAP:
            yield held[:end], divided
            held = held[end - OVERLAP :]
    yield held, False


def _decoded(code: str) -> Iterator[tuple[int, bytes]]:
    """(start, data) of a base64 run read from each of its first four characters.

    Text before the code may belong to the run ("com/" in a URL).  Wherever the
    code starts, one of the four readings is in step with it.
    """
    for start in range(4):
        part = code[start:]
        part = part[: len(part) - (len(part) % 4 == 1)]
        yield start, base64.b64decode(part + "=" * (-len(part) % 4))


def _readable(data: bytes) -> Iterator[tuple[int, int, str]]:
    """(start, end, text) of the stretches of UTF-8 text in the data that are long enough for a secret."""
    text, last, at = data.decode("utf-8", "surrogateescape"), 0, 0
    for m in READABLE.finditer(text):
        start = at + len(text[last : m.start()].encode("utf-8", "surrogateescape"))
        last, at = m.end(), start + len(m[0].encode())
        yield start, at, m[0]


def _inner_layers(layer: Layer) -> Iterator[Layer | None]:
    """The texts in the base64 runs of a layer, compressed ones included; None where an encoded run had to be divided."""
    for m in BASE64.finditer(layer.text):
        run = m[0].rstrip("=")
        code = re.sub(r"[\r\n]", "", run).translate({45: 43, 95: 47})
        # Where the characters of the code stand in the run, if it has line breaks.
        places = [i for i, c in enumerate(run) if c not in "\r\n"] if len(code) < len(run) else range(len(run))

        def inner(text: str, start: int, end: int) -> Layer:
            """A layer from the characters ``start`` to ``end`` of the code; padding belongs to its last ones."""
            return Layer(text, layer, [(0, m.start() + places[start], m.end() if end >= len(code) else m.start() + places[end - 1] + 1)])

        for first, data in _decoded(code):
            for start, end, text in _readable(data):
                yield inner(text, first + start * 4 // 3, first + -(-end * 4 // 3))
            for packed in PACKED.finditer(data):
                for block, divided in _unpacked(memoryview(data)[packed.start() :]):
                    if divided:
                        yield None
                    for _, _, text in _readable(block):
                        yield inner(text, first + packed.start() * 4 // 3, len(code))


def _opened(layer: Layer) -> Iterator[Layer | None]:
    if (text := _unescaped(layer)) is not None:
        yield text
    yield from _inner_layers(layer)


def find_secrets(text: str) -> tuple[list[Span], list[Span], int, int]:
    """(plain spans, all spans, decoded layers, divided runs) of a text.

    Spans are in characters of the text, end exclusive, ordered by start, then
    kind, then end.  A layer that was seen before at the same place of the text
    is not opened again, so data that decodes to itself ends the search, while
    each place of a repeated secret is found.
    """
    order = lambda span: (span[1], KINDS.index(span[0]), span[2])
    plain = scan(text)
    spans, seen, layers, divided = set(plain), set(), 0, 0
    # Depth first, so that of a large layer only one block is held at a time.
    work: list[Iterator[Layer | None]] = [iter([Layer(text)])]
    while work:
        for layer in work[-1]:
            if layer is None:
                divided += 1
                continue
            place = (hashlib.sha256(layer.text.encode("utf-8", "surrogatepass")).digest(), *layer.origin(0, len(layer.text)))
            if place in seen:
                continue
            seen.add(place)
            if layer.parent is not None:
                layers += 1
                spans.update((kind, *layer.origin(a, b)) for kind, a, b in scan(layer.text))
            work.append(_opened(layer))
            break
        else:
            work.pop()
    return sorted(plain, key=order), sorted(spans, key=order), layers, divided


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def secret_spans(docs: DataFrame) -> DataFrame:
    """Per document the secrets that its text holds.

    n_assign, n_access and n_hex count the spans that stand in the text as
    they are, base_sha256 is the digest of their list; ``spans`` lists all
    spans as kind:start:end, those from decoded layers included; n_layers
    counts the layers (or their blocks) long enough for a secret, n_too_large
    the encoded runs over MAX_RUN in compressed data: their parts are scanned
    apart, so only compressed data that crosses two parts stays closed.  A null text counts as empty; rows stay one to one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(1):
                plain, every, layers, divided = find_secrets(value.as_py() or "")
                counts = [sum(s[0] == kind for s in plain) for kind in KINDS]
                digest = hashlib.sha256(_joined(plain).encode()).hexdigest()
                rows.append((*counts, digest, _joined(every), layers, divided))
            columns = list(zip(*rows)) or [()] * 7
            kinds = [pa.int64()] * 3 + [pa.string()] * 2 + [pa.int64()] * 2
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_layers", "n_too_large"],
            )

    return texts(docs).mapInArrow(
        run,
        "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string, n_layers bigint, n_too_large bigint",
    )


def masked(text: str) -> str:
    """The text with every span that holds a secret replaced by MASK; overlapping spans become one."""
    out, last = [], 0
    for _, start, end in find_secrets(text)[1]:
        if start >= last:
            out += [text[last:start], MASK]
        last = max(last, end)
    return "".join([*out, text[last:]])


def mask_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with all their columns and rows, secrets in the text masked; a null text stays null."""
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = [None if (t := v.as_py()) is None else masked(t) for v in batch.column(place)]
            columns = [pa.array(clean, pa.string()) if i == place else c for i, c in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return docs.mapInArrow(run, docs.schema)
