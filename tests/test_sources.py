"""Tests for file readers and writers. The malformed lines and unusual labels are synthetic."""

import pytest

import linkrank
from linkrank.jobs import from_files
from linkrank.session import clone_session, local_table
from linkrank.sources import labels, vector_files
from linkrank.sources.archive import Archive
from linkrank.sources.edge_files import (
    parse_edge_list,
    parse_tsv,
    read_lines,
    read_numbered_lines,
)
from linkrank.sources.quarantine import MalformedInputError
from tests.odd_archive import write_archive
from tests.support import collect_as_dict, rows, read_output_lines, vector, write_files

# Maps each input line to its expected status from the TSV, edge list and labeled parsers.
LINES = {
    "1\t2": ("edge", "edge", "edge"),
    "1\t2\tx": ("edge", "edge", "edge"),
    "1 2": ("bad", "edge", "bad"),
    "# note": ("bad", "skipped", "bad"),
    "": ("bad", "skipped", "bad"),
    "1": ("bad", "bad", "bad"),
    "1\t": ("bad", "bad", "bad"),
    "a\tb": ("bad", "bad", "edge"),
    "5000000000\t1": ("edge", "edge", "edge"),
}
READERS = [
    linkrank.read_edges_tsv,
    linkrank.read_edge_list,
    linkrank.read_labeled_edges,
]


@pytest.mark.parametrize(
    "number, parse", list(enumerate([parse_tsv, parse_edge_list, labels.parse_labeled]))
)
def test_each_parser_classifies_lines(spark, number, parse):
    parsed = parse(local_table(spark, [(line,) for line in LINES], "value string"))
    assert collect_as_dict(parsed, "status", "value") == {
        line: statuses[number] for line, statuses in LINES.items()
    }


@pytest.mark.parametrize("read", READERS)
def test_malformed_line_raises_or_is_quarantined(spark, tmp_path, read):
    input_dir = write_files(tmp_path / "in", clean="1\t2\n", damaged="3\t4\r\noops\n")
    with pytest.raises(MalformedInputError, match="damaged.txt.*oops"):
        read(spark, input_dir)
    read(spark, input_dir, str(tmp_path / "bad"))
    assert rows(spark.read.parquet(str(tmp_path / "bad"))) == [("damaged.txt", "oops")]


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    input_dir = write_files(
        tmp_path, long="".join(f"{n}\n" for n in range(1, 301)), short="1\n2\n"
    )
    lines = read_numbered_lines(
        clone_session(spark, {"spark.sql.files.maxPartitionBytes": "200"}), input_dir
    )
    assert lines.count() == lines.filter("string(line_id) = value").count() == 302


def test_colliding_labels_get_different_ids(spark, monkeypatch):
    monkeypatch.setattr(labels, "LABEL_ID", "bigint(length({}))")
    pairs = local_table(
        spark,
        [("a", "b"), ("b", "cc"), ("a", "a")],
        "src_label string, dst_label string",
    )
    graph = labels.build_labeled_graph(pairs)
    ids = collect_as_dict(graph.vertices, "id", "label")
    assert len(set(ids.values())) == 3 and ids["cc"] == 2
    assert rows(graph.edges) == [
        (src, dst, ids[src], ids[dst]) for src, dst in rows(pairs)
    ]

    monkeypatch.setattr(labels, "SPARE_ID", "bigint(-length({}))")
    with pytest.raises(labels.LabelCollisionError):
        labels.build_labeled_graph(pairs)


def test_dictionary_preserves_ids_and_ignores_redelivered_files(spark, tmp_path):
    store_path = str(tmp_path / "store")
    initial = from_files.update_dictionary(
        spark, write_files(tmp_path / "in", m="x\ty\nx\tx\nbad\n"), store_path
    )
    assert rows(initial) == [
        ("x", 0, "m.txt", "m.txt", 3),
        ("y", 1, "m.txt", "m.txt", 1),
    ]
    expected = [
        ("a", 2, "b.txt", "b.txt", 1),
        ("x", 0, "m.txt", "m.txt", 3),
        ("y", 1, "b.txt", "m.txt", 2),
    ]
    for _ in range(2):
        assert (
            rows(
                from_files.update_dictionary(
                    spark, write_files(tmp_path / "in", b="a\ty\n"), store_path
                )
            )
            == expected
        )
    assert rows(
        labels.LabelDictionary(spark, store_path).quarantine.read().drop("digest")
    ) == [("m.txt", "bad", 1)]


def test_dictionary_ingests_new_content_with_an_existing_file_name(spark, tmp_path):
    store_path = str(tmp_path / "store")
    for dir_name, content in [("in1", "a\tb\n"), ("in2", "b\tc\n"), ("in3", "a\tb\n")]:
        from_files.update_dictionary(
            spark, write_files(tmp_path / dir_name, part=content), store_path
        )
    reingested = from_files.update_dictionary(spark, str(tmp_path / "in*"), store_path)
    assert collect_as_dict(reingested, "mentions", "label") == {"a": 1, "b": 2, "c": 1}


def test_unpack_preserves_source_file_names(spark, tmp_path):
    bom_line = "\N{BYTE ORDER MARK}x"
    lines = [
        ("007", bom_line),
        ("007", bom_line),
        ("007", ""),
        ("a/b c=%.txt", "1\t2"),
        ("a/b c=%.txt", bom_line),
    ]
    archive = Archive(
        spark,
        write_archive(
            tmp_path, {"edge_lines": [(n, *line) for n, line in enumerate(lines)]}
        ),
    )
    assert rows(
        read_lines(spark, archive.unpack("edge_lines")).select("file_name", "value")
    ) == sorted(lines)


@pytest.mark.parametrize("format", vector_files.FORMATS)
def test_ranks_and_reports_round_trip_exactly(spark, tmp_path, format):
    entries = {
        2**63 - 1: 0.1 + 0.2,
        -(2**63): -5e-324,
        0: 1.7976931348623157e308,
        1: 0.0,
    }
    linkrank.write_ranks(vector(spark, entries), str(tmp_path / "ranks"), format)
    assert (
        collect_as_dict(linkrank.read_ranks(spark, str(tmp_path / "ranks"), format))
        == entries
    )

    report = local_table(
        spark, [("Error (a, b)", 1e-9), ("Ratio", None)], "metric string, value double"
    )
    linkrank.write_report(report, str(tmp_path / "report"), format)
    assert rows(
        vector_files.read_report(spark, str(tmp_path / "report"), format)
    ) == rows(report)


def test_single_file_option_writes_one_file_per_vector(spark, tmp_path):
    entries = [("a", 1, 0.5), ("a", 2, 2.0), ("b", 1, -1.0)]
    vectors = local_table(spark, entries, "vector_name string, id long, value double")
    vector_files.write_vectors(
        vectors.repartition(3), str(tmp_path / "out"), single_file=True
    )
    assert sorted(read_output_lines(tmp_path / "out" / "vector_name=a")) == [
        "(1,0.5)",
        "(2,2.0)",
    ]
