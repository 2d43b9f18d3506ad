"""Decode landed filing archives: ZIP -> instance member -> XBRL fact elements.

Spark has no reader for an open-ended XML document inside a ZIP held in a
binary column, so this is the one place where Python does the work: an
Arrow-batched ``mapInArrow`` stage that runs on the executors next to the
scan.  Each archive is decoded exactly once, in memory, and the stage emits
one row per archive with its status and its fact elements in document order.
Everything after it (choosing a winner, deduplicating, nesting, pivoting) is
built-in Spark.

Two member rules exist:

* ``scheduled`` (default): the first entry in archive order that is not a
  folder and whose base name is ``instance.xbrl`` in any case, at any depth;
* ``standalone``: the first entry whose full name is ``instance.xbrl`` in any
  case, so only the top level counts.

Each element carries two flags that make deduplication a filter instead of
a shuffle: ``last_any`` marks the last element of its fact key (a later empty
element overrides a filled one), ``last_text`` the last element of its key
among those that have text (empty elements never override).
"""

from __future__ import annotations

import io
import re
import sys
import xml.etree.ElementTree as ET
import zipfile

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Executors get this module's code with the task, so the package need not be
# installed on them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MEMBER_NAME = "instance.xbrl"
# Fact elements after which a task hands on the rows it has decoded.  An element takes
# several hundred bytes in Python, and handing on this many at a time costs no more time.
PIECE_ELEMENTS = 10_000
SCHEDULED = "scheduled"
STANDALONE = "standalone"

ELEMENT = T.StructType(
    [
        T.StructField("ordinal", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("context", T.StringType()),
        T.StructField("raw_text", T.StringType()),
        T.StructField("last_any", T.BooleanType()),
        T.StructField("last_text", T.BooleanType()),
    ]
)

DECODED_FIELDS = [
    T.StructField("member", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("instance_bytes", T.LongType()),
    T.StructField("n_keys", T.IntegerType()),
    T.StructField("elements", T.ArrayType(ELEMENT)),
]

_ARROW_ELEMENT = pa.struct(
    [
        ("ordinal", pa.int64()),
        ("name", pa.string()),
        ("context", pa.string()),
        ("raw_text", pa.string()),
        ("last_any", pa.bool_()),
        ("last_text", pa.bool_()),
    ]
)


def find_member(zf: zipfile.ZipFile, mode: str):
    """The instance entry of an open archive under a member rule, or None."""
    for info in zf.infolist():
        if info.is_dir():
            continue
        name = info.filename
        candidate = name.rsplit("/", 1)[-1] if mode == SCHEDULED else name
        if candidate.lower() == MEMBER_NAME:
            return info
    return None


class _Counted:
    """A readable member that counts the bytes it has given."""

    def __init__(self, member):
        self.member, self.size = member, 0

    def read(self, size: int = -1) -> bytes:
        data = self.member.read(size)
        self.size += len(data)
        return data


def fact_elements(source) -> list[tuple[str, str, str | None]]:
    """(name, context, text before the first child) of every fact element, in document order.

    A fact is any element below the root, at any depth, whose un-namespaced
    ``contextRef`` attribute is present and not empty.  The name drops the
    namespace.  Units, decimals and nil flags are ignored.  The document is
    read as a stream: an element takes its place when it starts and its text
    when it ends, and is then let go.
    """
    out, open_facts, depth, root = [], [], 0, None
    for event, el in ET.iterparse(source, events=("start", "end")):
        if event == "start":
            root = el if depth == 0 else root
            context = el.get("contextRef") if depth else None
            open_facts.append(len(out) if context else None)
            if context:
                tag = el.tag
                if "}" in tag:
                    tag = tag.split("}", 1)[1]
                out.append((tag, context, None))
            depth += 1
        else:
            depth -= 1
            place = open_facts.pop()
            if place is not None:
                out[place] = (*out[place][:2], el.text)
            el.clear()
            if depth == 1:
                root.clear()
    return out


def last_flags(elements: list[tuple[str, str, str | None]]) -> tuple[list[bool], list[bool], int]:
    """Flags for the last element per fact key, overall and among elements with text."""
    n = len(elements)
    last_any = [False] * n
    last_text = [False] * n
    seen_any: set[str] = set()
    seen_text: set[str] = set()
    for i in range(n - 1, -1, -1):
        name, context, text = elements[i]
        key = f"{name}_{context}"
        if key not in seen_any:
            seen_any.add(key)
            last_any[i] = True
        if text is not None and key not in seen_text:
            seen_text.add(key)
            last_text[i] = True
    return last_any, last_text, len(seen_any)


def decode_archive(content: bytes | None, mode: str = SCHEDULED):
    """Decode one archive: (member, status, instance_bytes, n_keys, elements).

    status is 'not_zip' (empty, not a ZIP, truncated or unreadable),
    'no_instance', 'bad_xml' (the XML declaration decides the encoding) or
    'ok'.  elements is None unless the status is 'ok'.
    """
    if not content:
        return None, "not_zip", None, None, None
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        info = find_member(zf, mode)
        if info is None:
            return None, "no_instance", None, None, None
        with zf.open(info) as member:
            source = _Counted(member)
            try:
                elements = fact_elements(source)
            except (ET.ParseError, LookupError, ValueError):
                elements = None
            # A damaged member is no ZIP whatever its XML looks like, so read it to the end.
            while source.read(1 << 20):
                pass
    except Exception:
        return None, "not_zip", None, None, None
    if elements is None:
        return info.filename, "bad_xml", source.size, None, None
    last_any, last_text, n_keys = last_flags(elements)
    return info.filename, "ok", source.size, n_keys, (elements, last_any, last_text)


def _decoder(mode: str, passthrough: list[str], piece: int, fact_keys: str | None):
    wanted = re.compile(fact_keys).fullmatch if fact_keys is not None else None

    def decode_batches(batches):
        for batch in batches:
            first, held, decoded = 0, 0, []
            for content in batch.column("content"):
                *outcome, found = decode_archive(content.as_py(), mode)
                rows = found and _element_rows(*found, wanted)
                decoded.append((*outcome, rows))
                held += len(rows or ())
                if held >= piece:
                    yield _decoded_rows(batch.slice(first, len(decoded)), decoded, passthrough)
                    first, held, decoded = first + len(decoded), 0, []
            if decoded:
                yield _decoded_rows(batch.slice(first), decoded, passthrough)

    return decode_batches


def _element_rows(elements, last_any, last_text, wanted) -> list[tuple]:
    """(ordinal, name, context, text, flags) of an instance's elements, or of those with a wanted fact key."""
    rows = zip(range(len(elements)), elements, last_any, last_text)
    return [
        (ordinal, *element, last, with_text)
        for ordinal, element, last, with_text in rows
        if wanted is None or wanted(f"{element[0]}_{element[1]}")
    ]


def _decoded_rows(batch: pa.RecordBatch, decoded: list[tuple], passthrough: list[str]) -> pa.RecordBatch:
    """Output rows for the archives of a batch, with what was decoded from each."""
    offsets, columns = [0], [[], [], [], [], [], []]
    for *_, rows in decoded:
        if rows:
            for column, values in zip(columns, zip(*rows)):
                column.extend(values)
        offsets.append(len(columns[0]))
    values = pa.StructArray.from_arrays(
        [pa.array(column, field.type) for column, field in zip(columns, _ARROW_ELEMENT)], fields=list(_ARROW_ELEMENT)
    )
    elements = pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), values, mask=pa.array([d[4] is None for d in decoded], pa.bool_())
    )
    facts = [pa.array([d[k] for d in decoded], kind) for k, kind in enumerate((pa.string(), pa.string(), pa.int64(), pa.int32()))]
    return pa.RecordBatch.from_arrays(
        [*(batch.column(name) for name in passthrough), *facts, elements],
        names=passthrough + [f.name for f in DECODED_FIELDS],
    )


def decode_archives(
    archives: DataFrame, mode: str = SCHEDULED, piece: int = PIECE_ELEMENTS, fact_keys: str | None = None
) -> DataFrame:
    """One row per archive with member, status, instance_bytes, n_keys and elements.

    All columns of the input except ``content`` pass through unchanged.  Select
    and filter the input before calling this: nothing is pushed through the
    Python stage.  Rows are handed on whenever ``piece`` elements have come
    together, so a batch of large filings is never held as a whole.

    ``fact_keys`` is a pattern that whole fact keys (``<name>_<context>``) match: only
    such elements are handed on, so what no later step reads never leaves the task.
    ``n_keys`` counts all of them.
    """
    if mode not in (SCHEDULED, STANDALONE):
        raise ValueError(f"unknown member rule {mode!r}")
    passthrough = [f for f in archives.schema.fields if f.name != "content"]
    schema = T.StructType(passthrough + DECODED_FIELDS)
    return archives.mapInArrow(_decoder(mode, [f.name for f in passthrough], piece, fact_keys), schema)
