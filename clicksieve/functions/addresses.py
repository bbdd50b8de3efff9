"""IP address and lookup key expressions. The detectors compare addresses by exact string match."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_PLAIN_IPV4 = rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z"

_WITH_PORT = r"\A(?:([0-9.]+)|\[([0-9a-f:.]+)\]):[0-9]+\z"

# Full-width digits, dot and colon, and their ASCII equivalents.
FULLWIDTH_CHARS = "０１２３４５６７８９．："
HALFWIDTH_CHARS = "0123456789.:"


def normalize_ip(ip: Column) -> Column:
    """Normalize the formatting of an IP address.

    Take the first hop of a proxy chain, convert it to lowercase hex and ASCII digits, and strip
    surrounding whitespace, quotes and any port.
    """
    first_hop = F.btrim(F.substring_index(ip, ",", 1), F.lit(' \t\r\n"'))
    normalized = F.translate(
        first_hop, f"{FULLWIDTH_CHARS}ABCDEF", f"{HALFWIDTH_CHARS}abcdef"
    )
    return F.regexp_replace(normalized, _WITH_PORT, "$1$2")


def ipv4_subnet(ip: Column) -> Column:
    """Return the /24 subnet of a plain IPv4 address, or null for any other string."""
    return F.when(
        ip.rlike(_PLAIN_IPV4), F.concat(F.substring_index(ip, ".", 3), F.lit(".0/24"))
    )


def ipv4_to_long(ip: Column) -> Column:
    """Return the 32-bit value of a plain IPv4 address as a long, or null for any other string."""
    octets = F.split(ip, r"\.").cast("array<bigint>")
    ip_long = F.aggregate(
        octets, F.lit(0).cast("long"), lambda acc, octet: 256 * acc + octet
    )
    return F.when(ip.rlike(_PLAIN_IPV4), ip_long)


def long_to_ipv4(ip_long: Column) -> Column:
    """Convert a long to a dotted-decimal IPv4 address. Inverse of `ipv4_to_long`."""
    return F.concat_ws(
        ".", *(F.shiftright(ip_long, bits) % 256 for bits in (24, 16, 8, 0))
    )


def lookup_key(ip: Column, prefix: str | None) -> Column:
    """Return `<prefix>_<ip>`, or just the address if there is no prefix."""
    return F.concat(F.lit(f"{prefix}_"), ip) if prefix else ip


def ip_from_lookup_key(key: Column, prefix: str | None) -> Column:
    """Extract the address from a `lookup_key`, or return null if the key lacks the prefix."""
    if not prefix:
        return key
    return F.when(key.startswith(f"{prefix}_"), F.substr(key, F.lit(len(prefix) + 2)))
