"""Read raw JSON Lines dumps, plain or gzipped, into typed rows with their source positions."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_xor,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    substring_index,
    url_decode,
    when,
    xxhash64,
)

from truestars.columns import (
    CATEGORY,
    META_RENAMES,
    META_SEQ,
    PRODUCT,
    REVIEW_RENAMES,
    REVIEW_SEQ,
    USER,
    MissingColumnsError,
)
from truestars.functions import json_fields
from truestars.functions.text import strip
from truestars.operators.skew import get_shuffle_partitions
from truestars.session import run_concurrently
from truestars.sources.workspace import stage

Paths = str | Sequence[str]

_LOADED = "loaded"
_BLANK = "blank"
_UNREADABLE = "unreadable"

# Lines are numbered in runs (chunks) of this size, with one lookup table row per run.
_RUN_LINES = 1 << 16
_RUN_KEY = ["_path", "_split_start", "_run"]


class MalformedLineError(ValueError):
    """Raised when a dump has a line that is neither blank nor a JSON object."""


class PositionConflictError(ValueError):
    """Raised when new rows reuse stored sequence numbers, making the row order ambiguous."""


@dataclass(frozen=True)
class DumpSchema:
    """The declared fields of a dump, with their type converters and output column names.

    Scoring needs only `fields`. The `descriptive` and undeclared fields are read on request.
    """

    name: str
    fields: Mapping[str, Callable[[Column], Column]]
    renames: Mapping[str, str]
    order_column: str
    descriptive: Mapping[str, Callable[[Column], Column]]
    keeps_extras: bool = False
    flags_image_objects: bool = False

    def with_every_field(self) -> "DumpSchema":
        """Return a copy with the descriptive fields, and the rest in `extra_names`/`extra_json`."""
        return replace(
            self, fields={**self.fields, **self.descriptive}, keeps_extras=True
        )

    def with_opaque_images(self, flagged: bool = False) -> "DumpSchema":
        """Return a copy for dumps whose image entries may be objects rather than URLs.

        Objects are kept as JSON strings. If `flagged`, the `image_is_object` array marks them.
        """
        fields = {**self.fields, "images": json_fields.as_opaque_list}
        return replace(self, fields=fields, flags_image_objects=flagged)


REVIEW_DUMP = DumpSchema(
    "the review dump",
    {
        PRODUCT: json_fields.as_string,
        USER: json_fields.as_string,
        "rating": json_fields.as_number,
        "text": json_fields.as_string,
        "images": json_fields.as_string_list,
        "timestamp": json_fields.as_timestamp,
        "verified_purchase": json_fields.as_boolean,
        "helpful_vote": json_fields.as_signed_count,
    },
    REVIEW_RENAMES,
    REVIEW_SEQ,
    {"title": json_fields.as_string},
)
META_DUMP = DumpSchema(
    "the metadata dump",
    {
        PRODUCT: json_fields.as_string,
        "title": json_fields.as_string,
        "features": json_fields.as_string_list,
        "images": json_fields.as_string_list,
        "store": json_fields.as_string,
        "price": json_fields.as_number,
        "rating_number": json_fields.as_count,
    },
    META_RENAMES,
    META_SEQ,
    {CATEGORY: json_fields.as_string, "description": json_fields.as_string_list},
)


def parse_lines(lines: DataFrame, schema: DumpSchema) -> DataFrame:
    """Parse `raw_line`, batch or streaming, for `select_valid_rows` and `select_malformed_lines`."""
    record = col("_record")
    outcome = (
        when(record.isNotNull(), _LOADED)
        .when(strip("raw_line") == "", _BLANK)
        .otherwise(_UNREADABLE)
    )
    typed_columns = [
        convert(record[field]).alias(schema.renames.get(field, field))
        for field, convert in schema.fields.items()
    ]
    parsed = lines.withColumn(
        "_record", json_fields.parse_object(col("raw_line"), schema.fields)
    )
    if schema.flags_image_objects:
        typed_columns.append(
            json_fields.object_flags(record["images"]).alias("image_is_object")
        )
    if schema.keeps_extras:
        extras = json_fields.extract_extra_fields(col("raw_line"), schema.fields)
        parsed = parsed.withColumn("_extra", when(record.isNotNull(), extras))
        typed_columns += [
            col("_extra")[part].alias(f"extra_{part}") for part in ("names", "json")
        ]
    return parsed.select(
        *lines.drop("raw_line").columns,
        *typed_columns,
        outcome.alias("_outcome"),
        record[PRODUCT].isNotNull().alias("_names_product"),
        when(record.isNull(), col("raw_line")).alias("raw_line"),
    )


def select_valid_rows(parsed: DataFrame) -> DataFrame:
    """Return the typed rows for lines that parsed as JSON objects."""
    return parsed.filter(col("_outcome") == _LOADED).drop(
        "_outcome", "_names_product", "raw_line"
    )


def select_malformed_lines(
    parsed: DataFrame, location_columns: Sequence[str]
) -> DataFrame:
    """Return `location_columns` and `raw_line` for non-blank lines that are not JSON objects."""
    return parsed.filter(col("_outcome") == _UNREADABLE).select(
        *location_columns, "raw_line"
    )


class Dump:
    """A set of JSON Lines files, parsed once and staged in the shared workspace.

    Gzip files are not splittable. If one is large enough to cause a straggler task, the lines are
    rebalanced across tasks before the much more expensive parsing step. `partition_columns` are
    string columns read from `name=value` partition folders.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: Paths,
        schema: DumpSchema,
        partition_columns: Sequence[str] = (),
    ):
        self._schema = schema
        self._place = [*partition_columns, "file_name", "line_no"]
        lines = spark.read.text(_as_list(paths), lineSep="\n").select(
            *[_partition_value(name).alias(name) for name in partition_columns],
            col("_metadata.file_path").alias("_path"),
            col("_metadata.file_block_start").alias("_split_start"),
            # These IDs are consecutive within a split and stable across task retries.
            monotonically_increasing_id().alias("_id"),
            col("value").alias("raw_line"),
        )
        if _has_straggler(_list_files(spark, paths)):
            lines = lines.hint("rebalance", "_id")
        parsed = stage(parse_lines(lines, schema))
        self._parsed = parsed.withColumn("_run", expr(f"_id div {_RUN_LINES}"))
        self._runs = stage(self._summarize_runs())

    def rows(self, offset: int = 0) -> DataFrame:
        """Return the typed rows with `file_name`, `line_no` and the schema's order column.

        The order column is a gapless sequence ordered by file name, folder and line. To continue
        from an earlier load, pass its last sequence number as `offset`.
        """
        skipped_count = array_size(
            F.filter("_skipped", lambda line_id: line_id < col("_id"))
        )
        position = (
            col("_rows_before") + col("_id") - col("_first_id") - skipped_count + 1
        )
        fields = self._parsed.drop(*_RUN_KEY, "_id").columns
        with_line_numbers = self._located(self._runs_across_files())
        numbered = with_line_numbers.withColumn(
            self._schema.order_column, position + offset
        )
        return select_valid_rows(
            numbered.select(self._schema.order_column, "file_name", "line_no", *fields)
        )

    def unreadable_lines(self) -> DataFrame:
        """Return the malformed lines to quarantine, with their file name and line number."""
        return select_malformed_lines(self._located(self._runs), self._place)

    def require_sound(self) -> None:
        """Raise an error if any line is malformed, or if no record has a product key field."""
        malformed_count, has_product_key = self._runs.agg(
            F.sum("_damaged"), bool_or("_keyed")
        ).first()
        if malformed_count:
            first_malformed = (
                self.unreadable_lines().select(self._place).orderBy(self._place).first()
            )
            raise MalformedLineError(
                f"{self._schema.name} has {malformed_count} malformed line(s); "
                f"the first is line {first_malformed.line_no} of {first_malformed.file_name}"
            )
        if has_product_key is False:
            raise MissingColumnsError(self._schema.name, [PRODUCT])

    def _summarize_runs(self) -> DataFrame:
        """Compute counts, in-file offsets and skipped line IDs for each run of consecutive lines.

        This single pass over the lines supports row numbering, quarantine and validation.
        """
        is_valid = col("_outcome") == _LOADED
        runs = self._parsed.groupBy(_RUN_KEY).agg(
            F.min("_id").alias("_first_id"),
            count("*").alias("_lines"),
            count_if(is_valid).alias("_rows"),
            count_if(col("_outcome") == _UNREADABLE).alias("_damaged"),
            bool_or(when(is_valid, col("_names_product"))).alias("_keyed"),
            collect_list(when(~is_valid, col("_id"))).alias("_skipped"),
        )
        file_window = Window.partitionBy("_path").orderBy("_split_start", "_run")
        location_columns = {
            "_lines_before": _exclusive_running_sum("_lines", file_window),
            "_rows_before": _exclusive_running_sum("_rows", file_window),
            "file_name": _decode_uri(substring_index("_path", "/", -1)),
        }
        return runs.withColumns(location_columns)

    def _runs_across_files(self) -> DataFrame:
        """Return the runs with global row offsets that include the rows of preceding files.

        The single-partition window holds only per-file totals: less data than Spark's file listing.
        """
        file_totals = self._runs.groupBy("file_name", "_path").agg(
            F.sum("_rows").alias("_rows")
        )
        global_window = Window.orderBy("file_name", _decode_uri(col("_path")))
        file_offsets = file_totals.select(
            "_path", _exclusive_running_sum("_rows", global_window).alias("_file_start")
        )
        global_offset = col("_file_start") + col("_rows_before")
        return stage(
            self._runs.join(file_offsets, "_path").withColumn(
                "_rows_before", global_offset
            )
        )

    def _located(self, runs: DataFrame) -> DataFrame:
        """Join the parsed lines to `runs` and add `line_no`.

        Spark broadcasts `runs` if it is small. Otherwise, the bounded run size prevents skew.
        """
        line_no = col("_lines_before") + col("_id") - col("_first_id") + 1
        return self._parsed.join(runs, _RUN_KEY).withColumn("line_no", line_no)


def read_dump_pair(
    spark: SparkSession, review_paths: Paths, meta_paths: Paths
) -> tuple[DataFrame, DataFrame]:
    """Read reviews and listings as typed rows with sequence numbers, failing on malformed lines."""

    def read_validated(paths: Paths, schema: DumpSchema) -> DataFrame:
        dump = Dump(spark, paths, schema.with_opaque_images())
        dump.require_sound()
        return dump.rows()

    return run_concurrently(
        spark,
        lambda: read_validated(review_paths, REVIEW_DUMP),
        lambda: read_validated(meta_paths, META_DUMP),
    )


def require_new_positions(
    stored: DataFrame, incoming: DataFrame, key_columns: Sequence[str]
) -> None:
    """Raise an error if `incoming` reuses a stored sequence number with different key values.

    This happens when each dump is numbered from 1. Only stored rows within the incoming sequence
    range are read, and there are none if the numbering continued from the previous load.
    """
    min_seq, max_seq = incoming.agg(F.min(REVIEW_SEQ), F.max(REVIEW_SEQ)).first()
    stored_hashes, incoming_hashes = (
        df.select(REVIEW_SEQ, xxhash64(*key_columns).alias(name))
        for df, name in ((stored, "held"), (incoming, "wanted"))
    )
    joined = stored_hashes.filter(col(REVIEW_SEQ).between(min_seq, max_seq)).join(
        incoming_hashes, REVIEW_SEQ
    )
    conflicting_seq = joined.filter("held != wanted").agg(F.min(REVIEW_SEQ)).first()[0]
    if conflicting_seq is not None:
        raise PositionConflictError(
            f"another review is already stored at position {conflicting_seq}; "
            "load each dump after the one before, so that the numbering goes on"
        )


def fingerprint_files(spark: SparkSession, paths: Paths) -> str:
    """Return a fingerprint that changes when a file under `paths` is added, removed or modified."""
    file_hash = xxhash64("path", "length", "modificationTime")
    return str(
        tuple(_list_files(spark, paths).agg(count("*"), bit_xor(file_hash)).first())
    )


def _has_straggler(file_listing: DataFrame) -> bool:
    """Return whether any gzip file is larger than twice the average bytes per task."""
    gzip_size = when(col("path").endswith(".gz"), col("length"))
    max_gzip_size, total_size = file_listing.agg(
        F.max(gzip_size), F.sum("length")
    ).first()
    return (
        max_gzip_size is not None
        and max_gzip_size > 2 * total_size / get_shuffle_partitions(file_listing)
    )


def _exclusive_running_sum(column: str, window: WindowSpec) -> Column:
    return F.sum(column).over(window) - col(column)


def _list_files(spark: SparkSession, paths: Paths) -> DataFrame:
    return spark.read.format("binaryFile").load(_as_list(paths)).drop("content")


def _as_list(paths: Paths) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def _decode_uri(uri: Column) -> Column:
    return url_decode(F.replace(uri, lit("+"), lit("%2B")))


def _partition_value(name: str) -> Column:
    """Extract the value of partition column `name` from the file path.

    It is decoded twice because Spark escapes it in the folder name and again in the file URI.
    """
    return _decode_uri(
        _decode_uri(regexp_extract("_metadata.file_path", f".*/{name}=([^/]*)/", 1))
    )
