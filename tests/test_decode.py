"""Archive decoding and the fact rules of both readers, on archives built here."""

import io
import tracemalloc
import zipfile
from datetime import datetime

import pyarrow as pa
import pytest

from marketlake.operators import decode
from marketlake.operators import filings as ops
from marketlake.operators.decode import SCHEDULED, STANDALONE, decode_archive, decode_archives
from marketlake.schemas import ARCHIVE_LISTING
from marketlake.sources.archives import scan_archives

# A made-up instance exercising every element rule.
EDGE_XML = b"""<x:xbrl xmlns:x="urn:x" xmlns:a="urn:a" xmlns:b="urn:b" contextRef="Root">
  <x:context id="Cur"/>
  <a:Cash contextRef="Cur"> 10 </a:Cash>
  <a:Cash contextRef="Pri">8</a:Cash>
  <a:Note contextRef="Cur"/>
  <a:Debt contextRef="Cur">5</a:Debt>
  <b:Debt contextRef="Cur">6</b:Debt>
  <a:Tax contextRef="Cur">3</a:Tax>
  <a:Tax contextRef="Cur"/>
  <a:Group><a:Inner contextRef="Cur">7</a:Inner></a:Group>
  <a:Mixed contextRef="Cur">head<a:i/>tail</a:Mixed>
  <a:Skip contextRef="">9</a:Skip>
  <A_B contextRef="C">1</A_B>
  <A contextRef="B_C">2</A>
</x:xbrl>"""

SCHEDULED_FACTS = {
    "Cash_Cur": "10",
    "Cash_Pri": "8",
    "Note_Cur": "",
    "Debt_Cur": "6",
    "Tax_Cur": "",
    "Inner_Cur": "7",
    "Mixed_Cur": "head",
    "A_B_C": "2",
}
STANDALONE_FACTS = {
    "Cash_Cur": " 10 ",
    "Cash_Pri": "8",
    "Debt_Cur": "6",
    "Tax_Cur": "3",
    "Inner_Cur": "7",
    "Mixed_Cur": "head",
    "A_B_C": "2",
}


def make_zip(members: list[tuple[str, bytes]]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in members:
            zf.writestr(name, data)
    return buf.getvalue()


def listing(spark, rows):
    """Rows of (path, landed_at, content) as a binary-file listing."""
    data = [(p, t, len(c or b""), c) for p, t, c in rows]
    return spark.createDataFrame(data, ARCHIVE_LISTING)


def facts_of(spark, content, mode):
    df = listing(spark, [("s3a://l/filings/2025/TW1/ABCD/instance.zip", datetime(2025, 4, 30), content)])
    decoded = decode_archives(scan_archives(df).drop("file_name", "length"), mode)
    facts = ops.winner_facts(ops.choose_winners(decoded), mode)
    return {r["fact_key"]: (r["value"], r["name"]) for r in facts.collect()}


def test_scheduled_rules(spark):
    facts = facts_of(spark, make_zip([("instance.xbrl", EDGE_XML)]), SCHEDULED)
    assert {k: v for k, (v, _) in facts.items()} == SCHEDULED_FACTS
    assert facts["A_B_C"][1] == "A"


def test_standalone_rules(spark):
    facts = facts_of(spark, make_zip([("instance.xbrl", EDGE_XML)]), STANDALONE)
    assert {k: v for k, (v, _) in facts.items()} == STANDALONE_FACTS


@pytest.mark.parametrize(
    "members,scheduled,standalone",
    [
        ([("INSTANCE.XBRL", EDGE_XML)], "ok", "ok"),
        ([("sub/instance.xbrl", EDGE_XML)], "ok", "no_instance"),
        ([("myinstance.xbrl", EDGE_XML)], "no_instance", "no_instance"),
        ([("Taxonomy.xsd", b"<x/>")], "no_instance", "no_instance"),
        ([("instance.xbrl", b"<a><b></a>")], "bad_xml", "bad_xml"),
    ],
)
def test_member_rules(members, scheduled, standalone):
    content = make_zip(members)
    assert decode_archive(content, SCHEDULED)[1] == scheduled
    assert decode_archive(content, STANDALONE)[1] == standalone


def test_first_matching_member_wins():
    # Made-up archive with two matching members: the first in archive order is read.
    first = b'<r xmlns:a="urn:a"><a:X contextRef="C">first</a:X></r>'
    second = b'<r xmlns:a="urn:a"><a:X contextRef="C">second</a:X></r>'
    member, status, _, _, decoded = decode_archive(
        make_zip([("a/instance.xbrl", first), ("instance.xbrl", second)]), SCHEDULED
    )
    assert (member, status) == ("a/instance.xbrl", "ok")
    assert decoded[0][0][2] == "first"


# Made-up damaged downloads: nothing, an empty file, an error page, a cut-off ZIP.
@pytest.mark.parametrize(
    "content",
    [
        None,
        b"",
        b"<html><body>Not found</body></html>",
        make_zip([("instance.xbrl", EDGE_XML)])[:-30],
    ],
    ids=["null", "empty", "html", "truncated"],
)
def test_unreadable_archives_are_not_zip(content):
    member, status, size, _, decoded = decode_archive(content, SCHEDULED)
    assert (member, status, size, decoded) == (None, "not_zip", None, None)


def test_declaration_decides_encoding():
    text = '<?xml version="1.0" encoding="ISO-8859-1"?><r><X contextRef="C">café</X></r>'
    _, status, _, _, decoded = decode_archive(make_zip([("instance.xbrl", text.encode("latin-1"))]))
    assert status == "ok" and decoded[0][0][2] == "café"


def test_instance_without_facts_gives_empty_document(spark):
    content = make_zip([("instance.xbrl", b"<r><context id='x'/></r>")])
    df = listing(spark, [("s3a://l/filings/2025/TW1/ABCD/instance.zip", datetime(2025, 4, 30), content)])
    decoded = decode_archives(scan_archives(df).drop("file_name", "length"))
    docs = ops.filing_documents(ops.choose_winners(decoded)).collect()
    assert len(docs) == 1 and docs[0]["facts"] == {} and docs[0]["n_facts"] == 0
    assert ops.winner_facts(ops.choose_winners(decoded)).count() == 0


def test_newest_decodable_archive_wins_and_rejects_are_marked(spark):
    # Made-up landing history of one filing: good, error page, good, error page, partial.
    good_old = make_zip([("instance.xbrl", b'<r><X contextRef="C">old</X></r>')])
    good_new = make_zip([("instance.xbrl", b'<r><X contextRef="C">new</X></r>')])
    html = b"<html>error</html>"
    base = "s3a://l/filings/2025/TW1/ABCD/"
    df = listing(
        spark,
        [
            (base + "instance.zip", datetime(2025, 4, 1), good_old),
            (base + "instance (1).zip", datetime(2025, 4, 2), html),
            (base + "instance (2).zip", datetime(2025, 4, 3), good_new),
            (base + "instance (3).zip", datetime(2025, 4, 4), html),
            (base + "instance.zip.crdownload", datetime(2025, 4, 5), good_new),
        ],
    )
    decoded = decode_archives(scan_archives(df).drop("file_name", "length"))
    winners = ops.choose_winners(decoded)
    facts = ops.winner_facts(winners).collect()
    assert [(f["value"], f["path"]) for f in facts] == [("new", base + "instance (2).zip")]
    rejects = ops.rejects_with_supersession(ops.reject_reasons(decoded), winners)
    marks = {r["path"].rsplit("/", 1)[1]: (r["stage"], r["reason"], r["superseded"]) for r in rejects.collect()}
    assert marks == {
        "instance (1).zip": ("unzip", "not_zip", True),
        "instance (3).zip": ("unzip", "not_zip", False),
    }


def test_nesting_then_exploding_gives_the_fact_table(spark):
    content = make_zip([("instance.xbrl", EDGE_XML)])
    df = listing(spark, [("s3a://l/filings/2025/TW1/ABCD/instance.zip", datetime(2025, 4, 30), content)])
    winners = ops.choose_winners(decode_archives(scan_archives(df).drop("file_name", "length")))
    docs = ops.filing_documents(winners).collect()[0]
    nested = {k: (v["value"], v["context"], v["name"]) for k, v in docs["facts"].items()}
    flat = {
        r["fact_key"]: (r["value"], r["context"], r["name"]) for r in ops.winner_facts(winners).collect()
    }
    assert nested == flat


def test_large_filings_come_in_several_pieces(spark):
    fact = '<f{0} contextRef="C">v{0}</f{0}>'
    rows = [
        (f"s3a://l/filings/2025/TW1/AB{k}/instance.zip", datetime(2025, 4, 30),
         make_zip([("instance.xbrl", ("<r>" + "".join(fact.format(i) for i in range(200 + k)) + "</r>").encode())]))
        for k in range(9)
    ]
    scanned = scan_archives(listing(spark, rows)).drop("file_name", "length").coalesce(1)
    for piece in (1, 500, 100_000):
        found = {r.ticker: r for r in decode_archives(scanned, piece=piece).collect()}
        assert {t: len(r.elements) for t, r in found.items()} == {f"AB{k}": 200 + k for k in range(9)}
        assert [e.raw_text for e in found["AB3"].elements] == [f"v{i}" for i in range(203)]


def test_more_archives_in_a_batch_take_no_more_memory():
    facts = "".join(f'<f{i} contextRef="C">v{i}</f{i}>' for i in range(500))
    content = make_zip([("instance.xbrl", f"<r>{facts}</r>".encode())])
    peaks = []
    for archives in (20, 20, 120):  # the first run also fills caches
        batch = pa.RecordBatch.from_pydict({"content": [content] * archives})
        tracemalloc.start()
        rows = sum(out.num_rows for out in decode._decoder(SCHEDULED, [], decode.PIECE_ELEMENTS, None)([batch]))
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        assert rows == archives
    assert peaks[2] < 1.5 * peaks[1]


def test_damaged_member_with_bad_xml_is_no_zip():
    good = make_zip([("instance.xbrl", b"<r><open>" + bytes(range(32, 127)) * 3000)])
    assert decode_archive(good, SCHEDULED)[1] == "bad_xml"
    damaged = bytearray(good)
    damaged[len(damaged) // 2] ^= 0xFF
    assert decode_archive(bytes(damaged), SCHEDULED)[1] == "not_zip"
