"""Tests for the input and output data volume of a large graph's blocks."""

import numpy as np
import pytest

import linkrank
from linkrank.functions import arrays
from linkrank.plans import blocks
from linkrank.sources.edge_files import read_lines
from tests.support import rows, write_files


def test_partitioned_input_is_listed_once_and_preserves_file_names(
    spark, monkeypatch, tmp_path
):
    read_paths = []
    original_text = type(spark.read).text
    monkeypatch.setattr(
        type(spark.read),
        "text",
        lambda reader, path: read_paths.append(path) or original_text(reader, path),
    )
    write_files(tmp_path / "file_name=007", part="1 2")
    assert rows(read_lines(spark, str(tmp_path))) == [("007", "1 2", "007")]
    read_paths.clear()
    write_files(tmp_path / "file_name=a%3Ab", part="3 4")
    assert rows(read_lines(spark, str(tmp_path))) == [
        ("007", "1 2", "007"),
        ("a:b", "3 4", "a:b"),
    ]
    assert len(read_paths) == 1


@pytest.mark.parametrize("size", [0, 1, 500])
def test_float_row_compression_is_lossless(size):
    rng = np.random.default_rng(size)
    matrix = rng.choice(
        [0.0, -0.0, 5e-324, 1 / 3, -1 / 3, 1e308, np.inf, np.nan], (size, 3)
    )
    serialized = arrays.serialize_arrays(
        arrays.Compressed(arrays.encode_float_rows(matrix))
    )
    assert (
        arrays.decode_float_rows(arrays.unpack(serialized[0]), 3).tobytes()
        == matrix.tobytes()
    )
