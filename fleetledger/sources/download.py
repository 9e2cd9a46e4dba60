"""Reader for the upstream asset download, a folder of CSV files with some malformed records.

Unlike a master file, the download is loaded even if it contains invalid records. Each record
is accepted or rejected with a reason, and rejected records keep their raw text for repair.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from fleetledger import schemas
from fleetledger.functions.text import is_decimal_text, missing_to_null
from fleetledger.sources import csv_records, files
from fleetledger.sources.scratch import materialize, new_scratch_path

FILE_PATTERN = "*.csv"

_AMOUNT_COLUMNS = [
    field.name for field in schemas.DOWNLOAD if field.dataType == DoubleType()
]


@dataclass(frozen=True)
class Download:
    """Parsed data records with string fields and, for rejected records, a ``reason``."""

    checked: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, *, first_only: bool = False
    ) -> "Download":
        """Read all CSV files in the folder, or only the first by name if ``first_only`` is set."""
        names = files.glob(spark, folder, FILE_PATTERN)
        if not names:
            raise FileNotFoundError(f"There is no CSV file in {folder}")
        if unreadable := [name for name in names if ":" in name]:
            raise ValueError(
                f"Hadoop cannot read a file with a colon in its name: {unreadable[0]}"
            )
        selected = names[:1] if first_only else names
        staging_dir = new_scratch_path(spark, "download")
        paths = (
            files.ensure_visible_path(spark, f"{folder}/{name}", staging_dir)
            for name in selected
        )
        return cls.of_records(
            csv_records.read_records(spark, list(map(files.escape_glob, paths)))
        )

    @classmethod
    def of_records(cls, records: DataFrame) -> "Download":
        """Parse and validate raw records with ``file_path`` and ``csv_text`` columns."""
        names = schemas.DOWNLOAD.names
        parsed_df = csv_records.split_fields(records, names)
        data_df = parsed_df.where(~F.col(names[0]).eqNullSafe(names[0])).withColumns(
            {name: missing_to_null(name) for name in names}
        )
        invalid_amount_col = F.coalesce(
            *(F.when(~is_decimal_text(F.col(name)), name) for name in _AMOUNT_COLUMNS)
        )
        reason = F.when(
            csv_records.has_extra_fields(len(names)), "too_many_fields"
        ).when(invalid_amount_col.isNotNull(), "bad_number")
        # Part files in a Spark output folder are treated as one file named after the folder.
        encoded_name = F.regexp_extract("file_path", r"/([^/]*\.csv)(/part-[^/]*)?$", 1)
        validated_df = data_df.withColumn("reason", reason).select(
            F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B"))).alias(
                "file_name"
            ),
            "reason",
            F.when(F.col("reason") == "bad_number", invalid_amount_col).alias(
                "column_name"
            ),
            F.when(F.col("reason").isNotNull(), F.col("csv_text")).alias("csv_text"),
            *names,
        )
        return cls(validated_df)

    def parsed_once(self) -> "Download":
        """Return a materialized copy so that multiple outputs do not each reparse the files."""
        return Download(materialize(self.checked))

    def accepted(self) -> DataFrame:
        """Return ``file_name`` and the typed columns of all valid records."""
        typed_cols = [
            F.col(field.name).cast(field.dataType) for field in schemas.DOWNLOAD
        ]
        return self.checked.where(F.col("reason").isNull()).select(
            "file_name", *typed_cols
        )

    def assets(self) -> DataFrame:
        """Return the typed columns of all valid records."""
        return self.accepted().drop("file_name")

    def rejected(self) -> DataFrame:
        """Return the records with too many fields or a non-numeric amount."""
        return self.checked.where(F.col("reason").isNotNull()).drop(
            *schemas.DOWNLOAD.names
        )

    def untyped(self) -> DataFrame:
        """Return the string fields of records without extra fields, including invalid amounts."""
        well_formed_df = self.checked.where(
            ~F.col("reason").eqNullSafe("too_many_fields")
        )
        return well_formed_df.select(schemas.DOWNLOAD.names)
