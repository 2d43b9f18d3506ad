import gzip
import hashlib
from collections import defaultdict
from pathlib import Path

from marketlake.llm import queries, warc_archive
from tables import read, same_rows

SCHEMA = "page_id long, url string, html string, shard int, size long"


def expected(rows):
    same = defaultdict(list)
    for key, html in rows:
        same[html or ""].append(key)
    result = []
    for html, keys in same.items():
        data = html.encode()
        last = max((k for k in keys if k is not None), default=None)
        for key in keys:
            first = len(data) < 1000 or key is None or key == last
            result.append((key, len(data), hashlib.sha1(data).hexdigest(), "response" if first else "revisit", None if first else last))
    return result


def pages():
    long = "<p>é</p>" * 200
    rows = [(i, f"<b>{i}</b>" * (i % 300)) for i in range(500)]
    return rows + [(600, None), (601, ""), (602, long), (603, long), (604, long), (-5, long), (604, long), (None, long),
                   (605, "x" * 999), (606, "x" * 999), (607, "WARC/1.1\r\n\r\n" * 200), (608, "y" * 1000), (609, "y" * 1000)]


def table(spark, rows):
    return spark.createDataFrame([(i, f"http://a.example/é {i}\r\nX: y" if i != 3 else None, h, 1, 2) for i, h in rows], SCHEMA)


def test_round_trip_over_several_shards_and_files(spark, scratch):
    rows = pages()
    manifest = warc_archive.write_archives(table(spark, rows), f"{scratch}/a", shard_bytes=150_000, file_bytes=4_000)
    files = manifest.collect()
    assert len({f.shard for f in files}) > 2 and len(files) > len({f.shard for f in files})
    found = warc_archive.read_archives(spark, f"{scratch}/a", manifest)
    same_rows(found.select("id", "payload_bytes", "payload_digest", "record_type", "refers_to"), expected(rows))
    texts = {r.id: bytes(r.payload).decode() for r in found.where("record_type = 'response'").collect()}
    assert all(texts[i] == (h or "") for i, h in rows if i in texts)
    assert sorted(p.name for p in Path(f"{scratch}/a").iterdir()) == sorted(f.name for f in files)


def test_files_do_not_depend_on_partitions(spark, scratch):
    rows = table(spark, pages()[:480])
    for name, parts in (("one", 1), ("many", 7)):
        warc_archive.write_archives(rows.repartition(parts), f"{scratch}/{name}", shard_bytes=150_000)
    one, many = ({p.name: p.read_bytes() for p in Path(f"{scratch}/{n}").iterdir()} for n in ("one", "many"))
    assert one == many
    text = gzip.decompress(one["shard-000000-0000.warc.gz"])
    assert text.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")


def test_empty_table(spark, scratch):
    manifest = warc_archive.write_archives(table(spark, pages()).limit(0), f"{scratch}/e")
    assert manifest.count() == 0 and warc_archive.read_archives(spark, f"{scratch}/e", manifest).count() == 0


def test_pages_table(spark):
    docs = read(spark, "odd", "pages")
    folder = docs.inputFiles()[0].rsplit("/", 1)[0]
    found = queries.archived_pages(spark, folder)
    assert found.columns == ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    same_rows(found, expected([(r.page_id, r.html) for r in docs.collect()]))
