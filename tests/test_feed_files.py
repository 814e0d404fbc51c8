"""Test reading and writing feed files. All malformed input is synthetic."""

import csv
import gzip
import io
import random
from collections import Counter

import pyarrow as pa
import pytest

from tests.support import (
    HEADER,
    JUNE,
    to_multiset,
    make_feed_line,
    feed_rows,
    write_tables,
)
from vinledger.feed import parsing, queries, quoting
from vinledger.feed.landing import LINES_PER_FILE_NUMBER, read_feed
from vinledger.schema import FEED_FIELDS, FEED_HEADERS
from vinledger.sources.feed_files import read_written_feed, write_feed
from vinledger.sources.text_lines import read_lines


def _to_csv_line(values: tuple[str, ...]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=";").writerow(values)
    return buffer.getvalue().removesuffix("\r\n") + "\n"


@pytest.fixture(params=["128m", "9k"], ids=["whole", "in pieces"])
def either_way(request, configure):
    configure({"spark.sql.files.maxPartitionBytes": request.param})


def test_arbitrary_text_round_trips_with_minimal_quoting(spark, tmp_path, either_way):
    rng = random.Random(1)
    characters = "a ;\"\r\n\\#\té😀',\0\N{BYTE ORDER MARK}\N{LINE SEPARATOR}"
    rows = [("",) * len(FEED_FIELDS)] + [
        tuple("".join(rng.choices(characters, k=rng.randrange(5))) for _ in FEED_FIELDS)
        for _ in range(3_000)
    ]
    table = pa.table(dict(zip(FEED_FIELDS, zip(*rows, strict=True), strict=True)))
    write_feed(spark.createDataFrame(table).coalesce(1), str(tmp_path / "feed"))

    [file] = (tmp_path / "feed").glob("*.csv")
    assert file.read_bytes().decode() == HEADER + "\n" + "".join(
        map(_to_csv_line, rows)
    )
    assert to_multiset(read_written_feed(spark, str(tmp_path / "feed"))) == Counter(
        rows
    )
    assert to_multiset(read_feed(spark, str(file)).screened, *FEED_FIELDS) == Counter(
        rows
    )


def test_unclosed_quote_invalidates_only_its_own_line(spark, tmp_path, either_way):
    remarks = ['"never closed', *["fine"] * 997, 'rims 5"', '5" rims', '"two\r\nlines"']
    lines = [make_feed_line(vin=str(n), remarks=text) for n, text in enumerate(remarks)]
    (tmp_path / "feed.csv").write_bytes("\r\n".join([HEADER, *lines]).encode())
    feed = read_feed(spark, str(tmp_path))

    expected = enumerate([*remarks[1:-1], "two\r\nlines"], start=1)
    assert to_multiset(feed.screened, "vin", "remarks") == Counter(
        (str(n), text) for n, text in expected
    )
    assert to_multiset(feed.bad_lines, "line_no", "reason") == Counter(
        [(2, "bad_quotes")]
    )


def test_single_file_is_split_across_tasks(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "9k"})
    record = make_feed_line(vin="A", remarks='"two\nlines"')
    (tmp_path / "feed.csv").write_text("\n".join([HEADER, *[record] * 2_000]))
    assert read_feed(spark, str(tmp_path)).screened.count() == 2_000
    assert len(read_lines(spark, [str(tmp_path)]).lines.inputFiles()) > 6


def test_malformed_lines_are_quarantined_individually(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(quoting, "MAX_LINES_PER_RECORD", 3)
    records = [
        "short;VP",
        "",
        make_feed_line(vin="long") + ";x",
        make_feed_line(vin="A", remarks='"1\n2\n3"'),
        make_feed_line(vin="endless", remarks='"1\n2\n3\n4"'),
        'short;"1\n2"',
        make_feed_line(vin="B"),
    ]
    (tmp_path / "feed.csv").write_text("\n".join([HEADER, *records]))
    feed = read_feed(spark, str(tmp_path))
    assert to_multiset(feed.screened, "vin", "remarks") == Counter(
        [("A", "1\n2\n3"), ("B", "")]
    )
    assert dict(feed.bad_lines.select("line_no", "reason").collect()) == {
        4: "too_many_fields",
        **dict.fromkeys([8, 12], "bad_quotes"),
        **dict.fromkeys([2, 9, 10, 11, 13], "too_few_fields"),
    }


def test_records_and_bad_lines_are_parsed_in_single_pass(spark, tmp_path):
    (tmp_path / "good.csv").write_text(f"{HEADER}\n{make_feed_line(vin='A')}\n")
    (tmp_path / "short.csv").write_text(f"{HEADER};COLOR\n{make_feed_line(vin='B')}\n")
    feed = read_feed(spark, str(tmp_path))
    assert sorted(feed.bad_lines.inputFiles()) == sorted(feed.screened.inputFiles())
    assert to_multiset(feed.bad_lines, "line_text") == Counter(
        [(make_feed_line(vin="B"),)]
    )
    assert to_multiset(feed.screened, "vin") == Counter([("A",)])
    assert "extras" not in feed.screened.columns


def test_reads_windows_file_with_bom_and_crlf(spark, tmp_path):
    header = ";".join(f'"{name}"' for name in FEED_HEADERS.values())
    line = make_feed_line(vin="#A", phone1="007", remarks='"x;""y"""')
    (tmp_path / "feed.csv").write_bytes(
        f"\N{BYTE ORDER MARK}{header}\r\n{line}\r\n".encode()
    )
    actual = to_multiset(
        read_feed(spark, str(tmp_path)).screened, "vin", "phone1", "phone2", "remarks"
    )
    assert actual == Counter([("#A", "007", "", 'x;"y"')])


def test_each_file_is_parsed_with_its_own_header_or_flagged(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(parsing, "MAX_EXTRA_COLUMNS", 2)
    column_names = ["Z.Z", *reversed(list(FEED_HEADERS.values())[:-1]), "COLOR"]
    valid_csv = f"{HEADER}\n{make_feed_line(vin='A', remarks='x')}\n".encode()
    large_csv = "\n".join(
        [HEADER, *(make_feed_line(vin=str(n**5)) for n in range(20_000))]
    ).encode()
    files = {
        "_hidden.csv": (valid_csv, "hidden_name"),
        "cut off.gz": (gzip.compress(large_csv)[:-500], "unreadable"),
        "full.gz": (gzip.compress(valid_csv), "ok"),
        "no vin.csv": (valid_csv.partition(b";")[2], "missing_columns"),
        "not zipped.gz": (valid_csv, "unreadable"),
        "reordered.csv": (
            f"{';'.join(column_names)}\n\n{';'.join(column_names).lower()}".encode(),
            "ok",
        ),
        "wide.csv": (f"{HEADER};A;B;C".encode(), "too_many_columns"),
        "zero bytes.csv": (b"", "empty"),
    }
    for name, (content, _) in {**files, "_SUCCESS": (b"", None)}.items():
        (tmp_path / name).write_bytes(content)

    feed = read_feed(spark, str(tmp_path))
    assert to_multiset(feed.files, "file_number", "file_name", "verdict") == Counter(
        (file_number, f"{tmp_path}/{name}", verdict)
        for file_number, (name, (_, verdict)) in enumerate(files.items(), start=1)
    )
    records = {
        divmod(-row.row_id, LINES_PER_FILE_NUMBER): row
        for row in feed.screened.collect()
    }
    assert {
        position: (row.vin, row.remarks, row.extras)
        for position, row in records.items()
    } == {
        (3, 2): ("A", "x", None),
        (6, 3): ("sdi_vhcl.vin", "", [("COLOR", "color"), ("Z.Z", "z.z")]),
    }


@pytest.mark.parametrize(("missing_words", "phone"), [(False, "NA"), (True, "")])
def test_null_markers_are_recognized_only_when_enabled(
    spark, tmp_path, missing_words, phone
):
    (tmp_path / "feed.csv").write_text(f"{HEADER}\n{make_feed_line(phone1='NA')}\n")
    feed = read_feed(
        spark, str(tmp_path), parsing.FeedFormat(missing_words=missing_words)
    )
    assert to_multiset(feed.screened, "phone1", "rejected") == Counter(
        [(phone, not missing_words)]
    )


def test_extra_column_name_with_special_characters_round_trips(spark, tmp_path):
    column_name = "it's `a.b` \\n ${env:HOME} \\"
    (tmp_path / "feed.csv").write_text(
        f"{HEADER};{column_name}\n{make_feed_line(vin='A')};red\n"
    )
    write_feed(
        read_feed(spark, str(tmp_path / "feed.csv")).screened, str(tmp_path / "out")
    )
    [file] = (tmp_path / "out").glob("*.csv")
    assert file.read_text() == (tmp_path / "feed.csv").read_text()


def test_line_numbers_are_preserved_across_file_splits(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "700"})
    lines = [f"line {line_no}\r" if line_no % 7 else "" for line_no in range(1, 501)]
    (tmp_path / "big 100%+.csv").write_bytes("\n".join(lines).encode())

    actual = to_multiset(
        read_lines(spark, [str(tmp_path)]).lines, "file_name", "line_no", "line_text"
    )
    expected = [
        (f"{tmp_path}/big 100%+.csv", *numbered_line)
        for numbered_line in enumerate(lines, start=1)
    ]
    assert actual == Counter(expected)


def test_long_quoted_field_is_not_truncated(spark, tmp_path):
    remarks = 'x;"' * 100_000
    raw_lines = [
        HEADER,
        make_feed_line(vin="A", remarks='"' + remarks.replace('"', '""') + '"'),
    ]
    lines = [
        {"file_name": "f", "line_no": line_no, "line_text": text, "arrived_at": JUNE}
        for line_no, text in enumerate(raw_lines, start=1)
    ]
    [record] = queries.feed_file_ingest(
        spark, write_tables(tmp_path, feed_lines=lines)
    ).collect()
    assert record.remarks == remarks


def test_every_data_line_is_ingested_or_quarantined(spark, awkward_dir, store):
    records_df = queries.feed_file_ingest(spark, awkward_dir, store.root)
    checks = queries.feed_file_check(spark, awkward_dir).collect()

    quarantined_count = store.read("line_quarantine", "line_no BIGINT").count()
    assert records_df.count() + quarantined_count == sum(
        check.data_lines for check in checks
    )
    invalid_files = [
        (c.file_name,) for c in checks if c.verdict not in ("ok", "header_only")
    ]
    assert to_multiset(store.read("file_quarantine", "file_name STRING")) == Counter(
        invalid_files
    )


def test_only_unambiguous_codes_are_repaired(spark, tmp_path):
    raw_values = [
        "no tiene",
        "412,0",
        "(391) 234-5678",
        "1234567 Ext. 12",
        "1,234",
        "412-B",
        "٤١٢",
        "7",
    ]
    raw_values += ["2345678 - 7654321", "(1)", "2345678,0"]
    rows = (
        {"vin": value, field: value}
        for value in raw_values
        for field in ("selling_dealer", "phone1")
    )
    repaired_df = queries.feed_reject_repair(
        spark, write_tables(tmp_path, feed_rows=feed_rows(*rows))
    )
    assert to_multiset(repaired_df, "vin", "selling_dealer", "phone1") == Counter(
        [
            ("no tiene", "", ""),
            ("no tiene", "", ""),
            ("412,0", "412", ""),
            ("2345678,0", "2345678", ""),
            ("2345678,0", "", "2345678"),
            ("(391) 234-5678", "", "3912345678"),
            ("1234567 Ext. 12", "", "1234567"),
        ]
    )


def test_export_replaces_previous_export_only_on_success(spark, store, tmp_path):
    def read_exported_vins() -> Counter:
        return to_multiset(
            read_written_feed(spark, *store.head().folders("feed_export")), "vin"
        )

    first_dir = write_tables(tmp_path / "first", feed_rows=feed_rows({"vin": "A"}))
    second_dir = write_tables(tmp_path / "second", feed_rows=feed_rows({"vin": "B"}))
    queries.feed_export_lines(spark, first_dir, store.root)
    (tmp_path / "first/feed_rows.parquet/broken.parquet").write_text("not Parquet")
    with pytest.raises(Exception, match="broken.parquet"):
        queries.feed_export_lines(spark, first_dir, store.root)
    assert read_exported_vins() == Counter([("A",)])

    queries.feed_export_lines(spark, second_dir, store.root)
    assert read_exported_vins() == Counter([("B",)])
