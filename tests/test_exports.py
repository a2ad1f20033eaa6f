"""Tests for reading export archives, using synthetic and deliberately corrupted files."""

import io
import tracemalloc
import zipfile
from collections import Counter, defaultdict
from datetime import date
from itertools import groupby
from types import SimpleNamespace
from xml.etree import ElementTree

import pytest

from pulsefold.plans.snapshots import extract_latest_snapshots
from pulsefold.queries import exports as queries
from pulsefold.sources import exports
from pulsefold.sources.drop_folder import list_drop_folder
from pulsefold.sources.export_files import Export, element_rows, health_rows
from pulsefold.sources.stored_files import StorageError
from tests import plain_exports
from tests.builders import (
    MEMBER,
    write_drop_files,
    make_archive_row,
    make_export_xml,
    make_input_df,
    record,
    parse_utc,
    write_tables,
    make_zip,
)
from tests.compare import assert_rows_equal, assert_tables_equal, rows

SINGLE_RECORD_XML = make_export_xml([record("HeartRate", 61, "2024-12-30 08:00")])


def damaged_among(files):
    return [
        (file.path, file.status)
        for file in files
        if file.status not in ("ok", "ignored")
    ]


def quarantine(spark, output_dir):
    quarantine_df = spark.read.parquet(str(output_dir / "quarantine"))
    assert quarantine_df.filter("detail IS NULL").isEmpty()
    return quarantine_df.select("path", "status")


def get_snapshots_by_subject(data_dir):
    snapshots = defaultdict(list)
    for file in plain_exports.readable(plain_exports.read_export_files(data_dir)):
        row_counts = Counter(tuple(row.values()) for row in file.records())
        snapshots[file.subject_id].append((file.modified_at, row_counts))
    return snapshots.values()


def test_validate_archives_reports_status_per_file(spark, data_dir, tmp_path):
    def get_counts(file):
        return (
            (len(file.records()), len(file.workouts()))
            if file.status == "ok"
            else (None, None)
        )

    files = plain_exports.read_export_files(data_dir)
    assert_rows_equal(
        queries.validate_archives(spark, data_dir, str(tmp_path)),
        [
            (f.path, f.subject_id, f.status, len(f.content), *get_counts(f))
            for f in files
        ],
    )
    assert_rows_equal(quarantine(spark, tmp_path), damaged_among(files))


def test_element_serialization_round_trips(spark, data_dir, tmp_path):
    def to_tree(element):
        return element.tag, element.attrib, [to_tree(child) for child in element]

    files = plain_exports.read_export_files(data_dir)
    expected = {
        (file.path, file.subject_id, position, e.tag, len(e.attrib), len(e)): to_tree(e)
        for file in plain_exports.readable(files)
        for position, e in enumerate(file.root, start=1)
    }
    actual = rows(queries.read_export_archives(spark, data_dir, str(tmp_path)))
    assert len(actual) == len(expected)
    assert {
        row[:-1]: to_tree(ElementTree.fromstring(row[-1])) for row in actual
    } == expected
    assert_rows_equal(quarantine(spark, tmp_path), damaged_among(files))


@pytest.mark.parametrize(
    ("scan", "name"),
    [(queries.scan_records, "raw_records"), (queries.scan_workouts, "raw_workouts")],
)
def test_scans_read_only_latest_export(spark, data_dir, tmp_path, scan, name):
    latest = plain_exports.newest(plain_exports.read_export_files(data_dir))
    expected = plain_exports.build_raw_tables(plain_exports.readable(latest))[name]
    assert_tables_equal(
        scan(spark, data_dir, str(tmp_path)), expected.drop_columns("received_at")
    )
    assert_rows_equal(quarantine(spark, tmp_path), damaged_among(latest))


def test_snapshot_diff_compares_row_counts_in_latest_two_exports(spark, data_dir):
    expected = []
    for snapshots in get_snapshots_by_subject(data_dir):
        if len(snapshots) >= 2:
            (_, old), (_, new) = snapshots[-2:]
            expected += [(*row, old[row], new[row], "added") for row in new - old]
            expected += [(*row, old[row], new[row], "removed") for row in old - new]
    assert_rows_equal(queries.export_snapshot_diff(spark, data_dir), expected)


def test_record_history_has_one_row_per_validity_interval(spark, data_dir):
    expected = []
    for snapshots in get_snapshots_by_subject(data_dir):
        times = [time for time, _ in snapshots] + [None]
        for row in set().union(*(row_counts for _, row_counts in snapshots)):
            presence = enumerate(row in row_counts for _, row_counts in snapshots)
            for is_present, run in groupby(presence, key=lambda entry: entry[1]):
                indices = [index for index, _ in run]
                start, stop = indices[0], indices[-1] + 1
                if is_present:
                    expected.append((*row, start + 1, stop, times[start], times[stop]))
    assert_rows_equal(queries.record_history(spark, data_dir), expected)


def test_element_serialization_preserves_special_characters_and_deep_nesting():
    nested_xml = "<n>" * 5000 + "</n>" * 5000
    xml = f"<r><a b='&quot;&amp;&#9;'>x &lt; y<c/>]]&gt;</a>ignored{nested_xml}</r>"
    (_, first), (_, second), _ = element_rows(
        Export("export.zip", make_zip(xml), MEMBER)
    )
    parsed = ElementTree.fromstring(first[-1])
    assert (parsed.get("b"), parsed.text, parsed[0].tail) == ('"&\t', "x < y", "]]>")
    assert len(list(ElementTree.fromstring(second[-1]).iter())) == 5000


def test_scans_read_only_direct_children_and_preserve_text(spark):
    xml = """<?xml version="1.0" encoding="UTF-8"?>
    <!DOCTYPE Anything [<!-- one <Record> per sample --> <!ENTITY maker "Acme">]>
    <Anything xmlns="urn:made-up">
      <Correlation><Record type="nested"/></Correlation>
      <!-- <Record type="commented"/> --><![CDATA[<Record type="quoted"/>]]>
      <Record type="a" sourceName=" &maker; &lt;3&#10;Zoë " unit="" extra="1"><Record/></Record>
      <Workout duration="5">
        <WorkoutActivity><WorkoutStatistics type="nested"/></WorkoutActivity>
        <MetadataEntry key="k"/><MetadataEntry key="k" value="2"/>
      </Workout>
    </Anything>"""
    archive = make_archive_row("ann", "export.zip", "2025-01-01", make_zip(xml))
    extracted = exports.extract_exports(
        make_input_df(spark, "export_archives", [archive])
    )
    assert rows(exports.scan_records(extracted)) == [
        ("ann", "a", " Acme <3\nZoë ", None, "", None, None, None)
    ]
    assert rows(
        exports.scan_workouts(extracted), "duration", "statistics", "metadata"
    ) == [("5", (), (("k", None), ("k", "2")))]


@pytest.mark.parametrize(
    ("content", "status"),
    [
        (b"", "bad_zip"),
        (make_zip(SINGLE_RECORD_XML)[:-10], "bad_zip"),
        (make_zip(SINGLE_RECORD_XML, MEMBER.upper()), "missing_member"),
        (make_zip(""), "bad_xml"),
        (make_zip(SINGLE_RECORD_XML + "<Second/>"), "bad_xml"),
        (make_zip(b"<a b='\xff'/>"), "bad_xml"),
        (make_zip('<?xml version="1.0" encoding="made-up"?><a/>'), "bad_xml"),
        (make_zip(SINGLE_RECORD_XML.encode("utf-16")), "ok"),
    ],
    ids=range(8),
)
def test_check_classifies_corruption(content, status):
    assert Export("export.zip", content, MEMBER).check().status == status


@pytest.mark.parametrize("stored", [False, True])
def test_single_byte_corruption_does_not_raise(tmp_path, stored):
    valid_zip = make_zip(SINGLE_RECORD_XML)
    path = tmp_path / "export.zip"
    for position in range(len(valid_zip)):
        for mask in (0x01, 0x04, 0x06, 0x80, 0xFF):
            corrupted = bytearray(valid_zip)
            corrupted[position] ^= mask
            path.write_bytes(corrupted)
            export = Export(str(path), None if stored else bytes(corrupted), MEMBER)
            if export.check().status == "ok":
                assert [element.get("value") for element in export.elements()] == ["61"]


def test_storage_failure_is_not_reported_as_corruption(tmp_path, monkeypatch):
    class TimeoutStream(io.BytesIO):
        def size(self):
            return len(self.getvalue())

        def readinto(self, *_):
            raise TimeoutError

        read = readinto

    for path in (str(tmp_path / "export.zip"), "unknown://bucket/export.zip"):
        with pytest.raises(StorageError, match="Cannot open"):
            Export(path, None, MEMBER).check()

    storage = SimpleNamespace(
        open_input_file=lambda _: TimeoutStream(make_zip(SINGLE_RECORD_XML))
    )
    monkeypatch.setattr(
        "pulsefold.sources.stored_files.locate", lambda path: (storage, path)
    )
    with pytest.raises(StorageError, match="Cannot read"):
        Export("export.zip", None, MEMBER).check()


def test_large_export_streams_with_bounded_memory():
    xml = make_export_xml(
        record("HeartRate", i, "2024-12-30 08:00") for i in range(50_000)
    )
    export = Export("export.zip", make_zip(xml), MEMBER)
    tracemalloc.start()
    try:
        in_order_count = sum(
            e.get("value") == str(i) for i, e in enumerate(export.elements())
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert in_order_count == 50_000
    assert peak_bytes < len(xml) / 10


@pytest.mark.parametrize("size", [9_999, 10_000, 25_000])
def test_truncated_xml_yields_no_rows_regardless_of_size(spark, size):
    xml = make_export_xml([record("HeartRate", 61, "2024-12-30 08:00")] * size)
    files = [make_archive_row("whole", "export.zip", "2025-01-01", make_zip(xml))]
    files += [make_archive_row("cut", "export.zip", "2025-01-01", make_zip(xml[:-3]))]
    records = exports.scan_records(
        exports.extract_exports(make_input_df(spark, "export_archives", files))
    )
    assert rows(records.groupBy("subject_id").count()) == [("whole", size)]


def test_large_export_is_opened_once(monkeypatch):
    content = make_zip(
        make_export_xml([record("HeartRate", 61, "2024-12-30 08:00")] * 25_000)
    )
    calls, real_open = [], zipfile.ZipFile.open
    monkeypatch.setattr(
        zipfile.ZipFile, "open", lambda *args: calls.append(1) or real_open(*args)
    )
    *records, (validation, _, _) = health_rows(Export("export.zip", content, MEMBER))
    assert len(records) == validation.record_count == 25_000 and len(calls) == 1


@pytest.mark.parametrize(
    "layout",
    [
        "<Correlation>{}</Correlation>"
        "<Workout><MetadataEntry key='a'/><MetadataEntry key='b'/></Workout>",
        "<Workout><MetadataEntry key='a'>{0}</MetadataEntry>{0}<MetadataEntry key='b'/></Workout>",
    ],
    ids=["beside", "inside"],
)
def test_large_ignored_element_is_not_buffered(layout):
    xml = f"""<r>{layout.format('<Record type="nested">text</Record>' * 300_000)}</r>"""
    export = Export("export.zip", make_zip(xml), MEMBER)
    tracemalloc.start()
    try:
        (_, _, workout_row), (validation, _, _) = health_rows(export)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (workout_row[-1], validation.record_count) == ([("a", None), ("b", None)], 0)
    assert peak_bytes < 2_000_000


def test_diff_reads_older_exports_only_when_recent_ones_are_corrupt(spark):
    validity_flags = {"ann": "++++", "bob": "+++-+---", "cy": "+"}
    files = [
        make_archive_row(
            subject,
            f"export {day}.zip",
            f"2025-01-0{day}",
            make_zip(SINGLE_RECORD_XML * (flag == "+")),
        )
        for subject, flags in validity_flags.items()
        for day, flag in enumerate(flags, start=1)
    ]
    extracted = extract_latest_snapshots(
        make_input_df(spark, "export_archives", files), 2
    )
    counts = extracted.filter("verdict IS NOT NULL").groupBy("subject_id").count()
    assert rows(counts) == [("ann", 2), ("bob", 8)]


def test_blood_pressure_readings_are_paired_only_by_parent_element(spark, tmp_path):
    def make_correlation(end, *readings, kind="BloodPressure"):
        start_tag = (
            f'<Correlation type="HKCorrelationTypeIdentifier{kind}" sourceName="Cuff"'
        )
        return f'{start_tag} endDate="{end}">{"".join(readings)}</Correlation>'

    def make_reading(kind, attributes):
        return (
            f'<Record type="HKQuantityTypeIdentifierBloodPressure{kind}" {attributes}/>'
        )

    systolic = make_reading("Systolic", 'value="120.5" unit="mmHg"')
    diastolic = make_reading("Diastolic", 'value="n/a"')
    body = [
        make_correlation(
            "2024-12-30 23:00:00 -0500",
            make_reading("Systolic", 'value="1"'),
            systolic,
            diastolic,
        )
    ] * 2
    body += [
        make_correlation("soon", f"<Extra>{systolic}</Extra>"),
        make_correlation("soon", systolic, kind="Food"),
        systolic,
    ]
    xml = f"<r>{''.join(body)}</r>"
    files = [make_archive_row("ann", "export.zip", "2025-01-01", make_zip(xml))]
    files += [make_archive_row("cut", "export.zip", "2025-01-01", make_zip(xml[:-2]))]
    data_dir = write_tables(tmp_path / "data", export_archives=files)

    timestamped_row = (
        "ann",
        "Cuff",
        parse_utc("2024-12-31 04:00"),
        date(2024, 12, 30),
        120.5,
        "mmHg",
        None,
        None,
    )
    actual = queries.blood_pressure_readings(spark, data_dir, str(tmp_path))
    assert_rows_equal(
        actual, [timestamped_row, timestamped_row, ("ann", "Cuff", *[None] * 6)]
    )
    assert rows(quarantine(spark, tmp_path), "status") == [("bad_xml",)]


def test_empty_latest_file_in_drop_folder_is_selected_and_quarantined(spark, tmp_path):
    older = make_archive_row(
        "ann", "export.zip", "2025-01-01", make_zip(SINGLE_RECORD_XML)
    )
    write_drop_files(
        tmp_path, older, make_archive_row("ann", "export 2.zip", "2025-01-02", b"")
    )
    files = list_drop_folder(spark, str(tmp_path))
    extracted = exports.extract_exports(files, exports.latest_exports(files))
    assert exports.scan_records(extracted).isEmpty()
    assert_rows_equal(
        exports.get_corrupt_files(extracted).select("path", "modified_at", "status"),
        [
            (
                f"file:{tmp_path}/subject_id=ann/export 2.zip",
                parse_utc("2025-01-02"),
                "bad_zip",
            )
        ],
    )


def test_drop_folder_is_listed_and_read_from_storage(spark, tmp_path, caplog):
    write_drop_files(
        tmp_path,
        make_archive_row("007", "export 9.zip", "2025-01-01", b"older"),
        make_archive_row("007", "export [1].zip", "2025-01-02", b"tied"),
        make_archive_row(
            "007", "export [2] 100% é#.zip", "2025-01-02", make_zip(SINGLE_RECORD_XML)
        ),
        make_archive_row("007", "notes.zip", "2025-01-03", b"stray"),
        make_archive_row(
            "a%2Fb+c", "export.zip", "2025-01-01", make_zip(SINGLE_RECORD_XML)
        ),
        make_archive_row(
            "cut", "export.zip", "2025-01-01", make_zip(SINGLE_RECORD_XML)[:50]
        ),
    )
    (tmp_path / "export.zip").write_bytes(b"ownerless")

    files = list_drop_folder(spark, str(tmp_path))
    extracted = exports.extract_exports(files, exports.latest_exports(files))

    assert rows(exports.scan_records(extracted), "subject_id", "value") == [
        ("007", "61"),
        ("a/b+c", "61"),
    ]
    assert rows(exports.get_corrupt_files(extracted), "subject_id", "status") == [
        ("cut", "bad_zip")
    ]
    assert ("ignored", 5) in rows(
        exports.validate_archives(files), "status", "size_bytes"
    )
    assert "1 files belong to no subject" in caplog.text
