"""Aggregate IP addresses into CIDR ranges for firewall rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.functions.addresses import ipv4_to_long, long_to_ipv4
from clicksieve.session import materialize

# Addresses are merged within each /16, and then full /16s are merged with each other. In both
# stages a task sorts at most 65,536 rows.
_HALF_BITS = 16


def aggregate_cidr_ranges(addresses: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the fewest CIDR ranges that exactly cover the plain IPv4 addresses in `addresses`.

    Input rows must be distinct by `ip`. Each output row has the `cidr`, its address count as
    `ips`, and `aggregates` computed over the rows in the range.
    """
    ip_number = F.col("_number")
    # The explode blocks predicate pushdown, which would otherwise parse the address of every event.
    parsed = addresses.withColumn(
        "_number", F.explode(F.array(ipv4_to_long(F.col("ip"))))
    )
    hosts = materialize(
        _with_block_size(parsed.filter(ip_number.isNotNull()), "_number", "_hosts"),
        "hosts",
    )
    hosts = hosts.withColumn("_network", F.shiftright(ip_number, _HALF_BITS))
    full_networks = (
        hosts.filter(F.col("_hosts") == 2**_HALF_BITS).select("_network").distinct()
    )
    networks = _with_block_size(full_networks, "_network", "_networks")

    block_size = F.col("_hosts") * F.coalesce("_networks", F.lit(1))
    cidr = F.concat_ws(
        "/",
        long_to_ipv4(ip_number - ip_number % block_size),
        32 - F.bit_count(block_size - 1),
    )
    return (
        hosts.join(F.broadcast(networks), "_network", "left")
        .groupBy(cidr.alias("cidr"))
        .agg(F.count("*").alias("ips"), *aggregates)
    )


def _with_block_size(df: DataFrame, input_column: str, output_column: str) -> DataFrame:
    """Add the size of the largest fully populated, aligned block that contains each number."""
    number = F.col(input_column)
    prefix_window = Window.partitionBy("_upper").orderBy(number)
    run_window = Window.partitionBy("_upper", "_run")

    def size_if_within_run(size: int) -> Column:
        start = number - number % size
        return F.when(
            (start >= F.col("_first")) & (start + size - 1 <= F.col("_last")), size
        )

    block_size = F.greatest(
        *(size_if_within_run(2**bits) for bits in range(_HALF_BITS + 1))
    )
    return (
        df.withColumn("_upper", F.shiftright(number, _HALF_BITS))
        .withColumn("_run", number - F.row_number().over(prefix_window))
        .withColumns(
            {
                "_first": F.min(number).over(run_window),
                "_last": F.max(number).over(run_window),
            }
        )
        .select(*df.columns, block_size.cast("long").alias(output_column))
    )
