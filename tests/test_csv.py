"""Tests for CSV ingestion. All malformed records are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fleetledger import schemas
from fleetledger.plans import refresh
from fleetledger.sources import csv_records
from fleetledger.sources.download import Download
from fleetledger.sources.warehouse import Warehouse
from tests.awkward import csv_record
from tests.support import collect_multiset, get_executed_plan, settings, table

HEADER = ",".join(schemas.DOWNLOAD.names)


def make_edge_case_rows(count):
    rng = random.Random(3)
    fragments = [
        "a",
        " ",
        ",",
        '"',
        "\n",
        "\r",
        "\r\n",
        "\\",
        "é",
        "#",
        "\t",
        "😀",
        "x" * 700,
    ]

    def generate_field():
        return "".join(rng.choices(fragments, k=rng.randint(0, 5))) or None

    return [(generate_field(), f"{i:05d}", generate_field()) for i in range(count)]


def make_download_record(asset_id, price="10", extra=()):
    fields = [
        asset_id,
        "Laptop",
        *[""] * 7,
        "Room 1,\nrear",
        "NA",
        price,
        "",
        "",
        "",
        "OS",
    ]
    return csv_record([*fields, *extra])


@pytest.fixture
def in_blocks(spark, monkeypatch):
    """Force every file through the large-file reader, using small input splits."""
    monkeypatch.setattr(csv_records, "LARGE_FILE_BYTES", 0)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        yield


@pytest.fixture(params=["whole", "in_blocks"])
def either_reader(request):
    if request.param == "in_blocks":
        request.getfixturevalue("in_blocks")


def test_large_file_is_split_across_partitions(spark, tmp_path, in_blocks):
    (tmp_path / "big.csv").write_text(
        "\n".join(map(csv_record, make_edge_case_rows(600)))
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        records_df = csv_records.read_records(spark, str(tmp_path / "big.csv"))
        partition_sizes = [
            size
            for _, size in records_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 600
    assert max(partition_sizes) < 150


def test_records_within_a_split_are_not_shuffled(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_records, "LARGE_FILE_BYTES", 0)
    records = [csv_record(row) for row in make_edge_case_rows(300)]
    (tmp_path / "big.csv").write_bytes("\n".join(records).encode())
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
        records_df = csv_records.read_large_file_records(
            spark, str(tmp_path / "big.csv")
        ).select("csv_text")
        assert "ShuffleQueryStage" not in get_executed_plan(records_df)
        assert collect_multiset(records_df) == Counter(zip(records))


def test_large_file_split_boundaries_are_stable_across_passes(
    spark, tmp_path, in_blocks
):
    records = [csv_record(row) for row in make_edge_case_rows(300)]
    (tmp_path / "big.csv").write_bytes("\n".join(records).encode())
    records_df = csv_records.read_records(spark, str(tmp_path / "big.csv"))
    # Spark can also change the split size when executors are added or removed.
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "7k"}):
        assert collect_multiset(records_df.select("csv_text")) == Counter(zip(records))


def test_unclosed_quote_in_large_file_raises(spark, tmp_path, in_blocks, monkeypatch):
    monkeypatch.setattr(csv_records, "LONGEST_RECORD_BYTES", 10_000)
    (tmp_path / "big.csv").write_text('1,"open\n' + "2,plain\n" * 5_000)
    with pytest.raises(PySparkException, match="never closed"):
        csv_records.read_records(spark, str(tmp_path / "big.csv")).collect()


def test_each_download_record_is_loaded_or_quarantined(spark, tmp_path, either_reader):
    valid = make_download_record("A")
    bad_number = make_download_record("B", price="1,299.00")
    too_many_fields = make_download_record("C", price="$5", extra=[""])
    lines = [
        HEADER,
        valid,
        "",
        "  ",
        bad_number,
        HEADER,
        too_many_fields,
        "D,Laptop",
        valid,
    ]
    (tmp_path / "day 1+2.csv").write_text("\n".join(lines))
    (tmp_path / "backup.csv.old").write_text(make_download_record("E"))
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    assert collect_multiset(refresh.load_download(str(tmp_path), warehouse)) == {
        ("day 1+2.csv", "bad_number", "purchase_price_usd", bad_number): 1,
        ("day 1+2.csv", "too_many_fields", None, too_many_fields): 1,
    }
    columns = ("asset_id", "physical_location", "asset_status", "purchase_price_usd")
    assert collect_multiset(
        warehouse.read(refresh.DOWNLOAD_STAGING_TABLE).select(*columns)
    ) == {
        ("A", "Room 1,\nrear", None, 10.0): 2,
        ("D", None, None, None): 1,
    }


def test_first_only_reads_first_file_in_code_point_order(spark, tmp_path):
    for name in ("a.csv", "Z[1].csv", "A.CSV", "0.csv.old"):
        (tmp_path / name).write_text(f"{HEADER}\n{make_download_record(name)}\n")
    accepted_df = Download.read(spark, str(tmp_path), first_only=True).accepted()
    assert collect_multiset(accepted_df.select("file_name", "asset_id")) == {
        ("Z[1].csv", "Z[1].csv"): 1
    }


def test_download_without_csv_files_raises(spark, tmp_path):
    (tmp_path / "notes.txt").write_text(HEADER)
    with pytest.raises(FileNotFoundError):
        Download.read(spark, str(tmp_path))


def test_reads_hidden_files_with_dot_or_underscore_prefix(spark, tmp_path):
    names = (".c.csv", "_a.csv", "b.csv")
    for name in names:
        (tmp_path / name).write_text(f"{HEADER}\n{make_download_record(name)}\n")
    for first_only, expected in ((False, names), (True, names[:1])):
        accepted_df = Download.read(
            spark, str(tmp_path), first_only=first_only
        ).accepted()
        assert collect_multiset(accepted_df.select("file_name", "asset_id")) == Counter(
            zip(expected, expected)
        )


def test_colon_in_file_name_raises_descriptive_error(spark, tmp_path):
    (tmp_path / "export 10:30.csv").write_text(HEADER)
    with pytest.raises(ValueError, match="colon"):
        Download.read(spark, str(tmp_path))
