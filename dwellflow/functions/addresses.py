"""Column expressions for device MAC addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dwellflow.functions.columns import ColumnOrName, as_column


def standard_mac(mac: ColumnOrName) -> Column:
    """Normalize a MAC address to six colon-separated lowercase hex pairs, or null if it is invalid."""
    mac = as_column(mac)
    digits = F.regexp_replace(mac, "[ \t:-]", "")
    normalized = F.regexp_replace(F.lower(digits), "..(?=.)", "$0:")
    return F.when(mac.rlike(r"^[0-9a-f]{2}(?::[0-9a-f]{2}){5}\z"), mac).when(
        digits.rlike(r"^[0-9A-Fa-f]{12}\z"), normalized
    )


def is_private_mac(mac: ColumnOrName) -> Column:
    """Return whether ``mac`` is a locally administered unicast address, as used for MAC randomization on phones."""
    second_digit = F.substring(standard_mac(mac), 2, 1)
    return F.coalesce(second_digit.isin("2", "6", "a", "e"), F.lit(False))


def device_sample_hash(mac: ColumnOrName, seed: int = 0) -> Column:
    """Hash the MAC address and seed to a deterministic value uniformly distributed over [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), mac), 11) / float(1 << 53)
