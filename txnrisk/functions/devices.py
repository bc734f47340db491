"""Row-level device features: device family, platform and screen aspect ratio."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    greatest,
    lit,
    nullif,
    regexp_extract,
    try_divide,
    when,
)

# Device names frequent enough to get their own category.
COMMON_DEVICES = ("Windows", "iOS Device", "MacOS", "Trident/7.0")
# Maps keywords in an operating system name to platform codes.
PLATFORM_CODES = {"Android": 1, "Windows": 2, "Mac": 3, "iOS": 3, "Linux": 4}

_SCREEN_SIZE_PATTERN = r"\A *([+-]?[0-9]+) *x *([+-]?[0-9]+) *(?:x|\z)"
_UNKNOWN_RATIO = 999.0


def common_device(name: Column) -> Column:
    """Return the device name if it is in ``COMMON_DEVICES``, otherwise null."""
    return when(name.isin(*COMMON_DEVICES), name)


def platform_code(os_name: Column) -> Column:
    """Return the highest platform code matching the OS name, or 0 if none matches or the name is null."""
    codes = [
        when(os_name.contains(keyword), code)
        for keyword, code in PLATFORM_CODES.items()
    ]
    return greatest(lit(0), *codes)


def screen_aspect_ratio(resolution: Column) -> Column:
    """Parse 'WIDTHxHEIGHT' into width / height. Return null for malformed input, zero height or the sentinel ratio 999."""
    width, height = (
        regexp_extract(resolution, _SCREEN_SIZE_PATTERN, group).try_cast("double")
        for group in (1, 2)
    )
    return when(
        resolution.rlike(_SCREEN_SIZE_PATTERN),
        nullif(try_divide(width, height), lit(_UNKNOWN_RATIO)),
    )
