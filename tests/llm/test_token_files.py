import numpy as np
import pytest

from marketlake.llm.token_files import document_tokens
from tables import same_rows


def expected(name, ids, end):
    rows, start = [], 0
    for at, token in enumerate(ids):
        if token == end:
            rows.append((name, len(rows) + 1, start, at - start, True))
            start = at + 1
    return rows + ([(name, len(rows) + 1, start, len(ids) - start, False)] if start < len(ids) else [])


@pytest.mark.parametrize(("width", "block"), [(2, 7), (4, 1), (4, 64), (4, 10_000)])
def test_documents_across_blocks(spark, scratch, width, block):
    rng = np.random.default_rng(width + block)
    files = {"a": rng.integers(0, 9, 300), "b": np.zeros(5, int), "c": np.full(150, 3), "d": np.array([], int),
             "e": np.append(rng.integers(1, 9, 99), 0)}
    rows = []
    for name, ids in files.items():
        with open(f"{scratch}/{name}.bin", "wb") as out:
            out.write(ids.astype(f"<u{width}").tobytes() + (b"\1" if name == "a" else b""))
        rows += expected(f"file:{scratch}/{name}.bin", ids.tolist(), 0)
    same_rows(document_tokens(spark, scratch, 0, "*.bin", width, block), rows)
