"""Read and validate exported deliveries."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloakroom.functions.delimited import SEPARATOR, field_count
from cloakroom.sinks.deliveries import PAIR_COLUMNS, PAIR_HEADER, TRIGGER_HEADER
from cloakroom.storage import Location, strict_reader


class InvalidDeliveryError(RuntimeError):
    """A delivery does not match its trigger file and must not be loaded."""


class Trigger(NamedTuple):
    filename: str
    records: int


def read_trigger(trigger_file: Location) -> Trigger:
    header, _, row = trigger_file.read_text().strip().partition("\n")
    filename, _, record_count = row.rpartition(",")
    if header.strip() != TRIGGER_HEADER or not filename or not record_count.isdecimal():
        raise InvalidDeliveryError(f"{trigger_file} is not a trigger file")
    return Trigger(filename, int(record_count))


def read_delivery(trigger_file: Location) -> DataFrame:
    """Read ``actual_data`` and ``tokenised_data`` as raw strings from the pair file named in ``trigger_file``.

    The file must have a header, two fields per line and a record count that matches the trigger file.
    """
    expected = read_trigger(trigger_file)
    pair_file = trigger_file.parent / expected.filename
    lines = strict_reader(trigger_file.spark, "line string").text(
        pair_file.literal, lineSep="\n"
    )
    is_header = F.col("line") == PAIR_HEADER
    num_lines, num_headers, num_malformed = lines.agg(
        F.count("*"),
        F.count_if(is_header),
        F.count_if(field_count(F.col("line"), SEPARATOR) != len(PAIR_COLUMNS)),
    ).first()
    if num_malformed or not num_headers:
        raise InvalidDeliveryError(
            f"{pair_file} lacks its header or has lines without exactly two fields"
        )
    if num_lines - 1 != expected.records:
        raise InvalidDeliveryError(
            f"{pair_file} has {num_lines - 1} data lines, but {expected.records} were announced"
        )

    # A data row can be identical to the header, so add back all but one of the matching lines.
    restored_lines = trigger_file.spark.range(num_headers - 1).select(
        F.lit(PAIR_HEADER).alias("line")
    )
    fields = F.split("line", SEPARATOR)
    data_lines = lines.filter(~is_header).unionByName(restored_lines)
    return data_lines.select(
        *[F.get(fields, index).alias(name) for index, name in enumerate(PAIR_COLUMNS)]
    )
