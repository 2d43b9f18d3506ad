import pytest

from marketlake.sinks.paths import arrow_uri, open_folder


@pytest.mark.parametrize(("path", "expected"), [
    ("s3a://bucket/landed/x", "s3://bucket/landed/x"),
    ("s3n://bucket/x", "s3://bucket/x"),
    ("s3://bucket/x", "s3://bucket/x"),
    ("hdfs://host:8020/x", "hdfs://host:8020/x"),
    ("file:///tmp/x", "file:///tmp/x"),
    ("file:/tmp/x", "file:///tmp/x"),
    ("/tmp/x", "file:///tmp/x"),
])
def test_schemes_are_named_as_arrow_names_them(path, expected):
    assert arrow_uri(path) == expected


def test_local_folder_opens(scratch):
    filesystem, base = open_folder(f"file://{scratch}/")
    with filesystem.open_output_stream(f"{base}/one.txt") as out:
        out.write(b"text")
    assert open(f"{scratch}/one.txt").read() == "text"
