import gzip
import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metricmill.sources import csv_files, csv_pieces
from metricmill.sources.csv_files import CsvFormat, read_csv, read_csv_inferred

MULTILINE = CsvFormat(multiline=True)
NOTES_SCHEMA = StructType().add("id", "long").add("note", "string").add("tag", "string")
SPLIT_SIZE_BYTES = 2_000

# Maps raw CSV fields to their parsed values. All are synthetic, including the unescaped quotes.
FIELDS = {
    "plain": "plain",
    "": None,
    '""': "",
    '5" disk': '5" disk',
    '"\n"': "\n",
    '"é,;\n\n""b""\n"': 'é,;\n\n"b"\n',
    '"a\n1,b,c\n1;b;c\nd"': "a\n1,b,c\n1;b;c\nd",
    '"""\n"""': '"\n"',
}


@pytest.fixture(autouse=True)
def small_shares(spark, monkeypatch):
    """Lower the split thresholds so files of a few kilobytes take the large-file read path."""
    monkeypatch.setattr(csv_pieces, "LARGEST_WHOLE_FILE", SPLIT_SIZE_BYTES)
    monkeypatch.setattr(csv_files, "INFERENCE_SHARE", SPLIT_SIZE_BYTES // 8)
    spark.conf.set("spark.sql.files.maxPartitionBytes", SPLIT_SIZE_BYTES)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def make_notes_csv(ids, separator=",", ending="\n"):
    """Return the bytes of a generated CSV file and its expected parsed rows."""
    choice = random.Random(1).choice
    raw_rows = [(i, choice(list(FIELDS)), choice(list(FIELDS))) for i in ids]
    text = ending.join(
        separator.join(map(str, record)) for record in [NOTES_SCHEMA.names, *raw_rows]
    )
    return text.encode(), [(i, FIELDS[note], FIELDS[tag]) for i, note, tag in raw_rows]


@pytest.mark.parametrize(("separator", "ending"), [(",", "\n"), (";", "\r\n")])
def test_large_file_is_split_across_tasks(spark, tmp_path, separator, ending):
    content, expected = make_notes_csv(range(2_000), separator, ending)
    (tmp_path / "notes.csv").write_bytes(content)
    df = read_csv(
        spark, str(tmp_path), NOTES_SCHEMA, CsvFormat(separator, multiline=True)
    )
    assert sorted(df.collect()) == expected
    assert max(n for _, n in df.groupBy(F.spark_partition_id()).count().collect()) < 150


def test_field_spanning_multiple_splits_is_read_intact(spark, tmp_path):
    long_field = "1,looks like,a record\n" * 500
    (tmp_path / "notes.csv").write_text(
        f'id,note,tag\n1,"{long_field}","{long_field}"\n2,a,"{long_field}"\n3,b,c\n'
    )
    df = read_csv(spark, str(tmp_path), NOTES_SCHEMA, MULTILINE)
    assert sorted(df.collect()) == [
        (1, long_field, long_field),
        (2, "a", long_field),
        (3, "b", "c"),
    ]


def test_reads_split_and_unsplit_files_together(spark, tmp_path):
    files = {
        "large [1] 100%.csv": make_notes_csv(range(300)),
        "large.csv": make_notes_csv(range(300, 600), ending="\r\n"),
        "small {a}.csv": make_notes_csv(range(600, 610)),
        "packed.csv.gz": make_notes_csv(range(610, 2_000)),
    }
    for name, (content, _) in files.items():
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith("gz") else content
        )
    df = read_csv(spark, str(tmp_path), NOTES_SCHEMA, MULTILINE)
    assert sorted(df.collect()) == [
        row for _, expected in files.values() for row in expected
    ]


def test_last_record_of_split_file_widens_inferred_type(spark, tmp_path):
    content, expected = make_notes_csv([*range(300), 300.5])
    (tmp_path / "notes.csv").write_bytes(content)
    df = read_csv_inferred(spark, str(tmp_path), MULTILINE)
    assert df.dtypes == [("id", "double"), ("note", "string"), ("tag", "string")]
    assert sorted(df.collect()) == expected
    assert df.select(F.spark_partition_id()).distinct().count() > 1


def test_preserves_partition_column_from_directory_name(spark, tmp_path):
    content, expected = make_notes_csv(range(300))
    (tmp_path / "shop=7").mkdir()
    (tmp_path / "shop=7" / "notes.csv").write_bytes(content)
    df = read_csv_inferred(spark, str(tmp_path), MULTILINE)
    assert sorted(df.collect()) == [(*row, 7) for row in expected]


def test_validates_header_of_split_file(spark, tmp_path):
    # Intentionally swap two header columns so the header does not match the schema.
    (tmp_path / "notes.csv").write_bytes(
        make_notes_csv(range(300))[0].replace(b"note,tag", b"tag,note")
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="does not conform"):
        read_csv(spark, str(tmp_path), NOTES_SCHEMA, MULTILINE).collect()


def test_schema_inference_task_count_scales_with_file_count(spark, tmp_path):
    for i in range(40):
        last_value = "0.5" if i == 39 else "1"
        body = '1,"a\nb",true,2024-03-10,\n' * 60 + f"{last_value},,,,\n"
        (tmp_path / f"{i}.csv").write_text("share,note,seen,day,unused\n" + body)
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "inference")
    try:
        df = read_csv_inferred(spark, str(tmp_path), MULTILINE)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert [dtype for _, dtype in df.dtypes] == [
        "double",
        "string",
        "boolean",
        "date",
        "string",
    ]
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    [stage_id] = tracker.getJobInfo(
        max(tracker.getJobIdsForGroup("inference"))
    ).stageIds
    assert tracker.getStageInfo(stage_id).numTasks == 40
    assert not sc.getConf().contains("spark.files.maxPartitionBytes")
