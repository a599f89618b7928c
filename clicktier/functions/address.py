"""IPv4 addresses as numbers, and the region directory's fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

IPV4 = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$"
ADDRESS_SPACE_END = 4294967295
# Width of the address buckets used to turn a range lookup into an equi-join: /16 blocks.
BUCKET_SHIFT = 16


def ip_number(ip: Column | str = "ip") -> Column:
    """a.b.c.d as a*2^24 + b*2^16 + c*2^8 + d when each part is 0..255, else null."""
    a = F.col(ip) if isinstance(ip, str) else ip
    octets = [F.regexp_extract(a, IPV4, i).try_cast("bigint") for i in range(1, 5)]
    valid = a.rlike(IPV4)
    for o in octets:
        valid = valid & (o <= 255)
    number = (octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3])
    return F.when(valid, number)


def address_bucket(number: Column | str) -> Column:
    n = F.col(number) if isinstance(number, str) else number
    return F.shiftright(n, BUCKET_SHIFT)


def province(region: Column | str = "region") -> Column:
    """Field 2 (from 0) of a 'country|area|province|city|isp' region; '0' or missing gives ''."""
    r = F.col(region) if isinstance(region, str) else region
    return F.coalesce(F.nullif(F.get(F.split(r, r"\|"), 2), F.lit("0")), F.lit(""))
