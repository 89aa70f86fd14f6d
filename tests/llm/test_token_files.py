import numpy as np
import pytest

from pagewise.llm import token_files

END = 9


def plain(tokens):
    """``(start, n_tokens)`` of each document, by reading token after token."""
    found, start = [], 0
    for i, token in enumerate(tokens):
        if token == END:
            found.append((start, i - start))
            start = i + 1
    return found + [(start, len(tokens) - start)] * (start < len(tokens))


@pytest.mark.parametrize("block_bytes, scan_blocks", [(2, 3), (14, 2), (1_000_000, 1000)])
def test_counts_equal_a_plain_scan(spark, tmp_path, monkeypatch, block_bytes, scan_blocks):
    monkeypatch.setattr(token_files, "_SCAN_BLOCKS", scan_blocks)
    rng = np.random.default_rng(1)
    files = {f"f{i}.bin": rng.choice([1, 2, END], 60, p=[0.6, 0.3, 0.1]) for i in range(3)}
    files |= {"empty.bin": [], "open.bin": [1, 2, 3], "ends.bin": [END] * 4, "long.bin": [1] * 50 + [END], "closed.bin": [END, 1, END]}
    for name, tokens in files.items():
        (tmp_path / name).write_bytes(np.array(tokens, dtype="<u2").tobytes())
    (tmp_path / "cut.bin").write_bytes(b"\x01\x00\x09\x00\x01")
    (tmp_path / "other.txt").write_bytes(b"not tokens")
    found = {}
    for r in token_files.count_document_tokens(spark, str(tmp_path), END, "*.bin", block_bytes=block_bytes).collect():
        found.setdefault(r.file, {})[r.document] = (r.start, r.n_tokens)
    expected = {name: dict(enumerate(plain(tokens))) for name, tokens in files.items() if len(tokens)}
    assert found == expected | {"cut.bin": {0: (0, 1)}}
