"""Where the members of a ZIP file lie, read from its directory alone.

Only the end of the file and its central directory are read, never the members.
Files over 4 GiB or with more than 65,535 members (ZIP64) are covered.
"""

from __future__ import annotations

import struct
from collections.abc import Callable
from typing import NamedTuple

# Reads ``length`` bytes of a file from ``start`` on.
RangeReader = Callable[[int, int], bytes]

END = struct.Struct("<4s4H2LH")
END64_LOCATOR = struct.Struct("<4sLQL")
END64 = struct.Struct("<4sQ2H2L4Q")
ENTRY = struct.Struct("<4s6H3L5H2L")
LOCAL = struct.Struct("<4s5H3L2H")
MAX_COMMENT = 0xFFFF
STORED = 0


class Member(NamedTuple):
    """``start`` is where the member's data begins in the file."""

    name: str
    method: int
    start: int
    size: int


def _directory_place(read: RangeReader, file_size: int) -> tuple[int, int]:
    tail_start = max(0, file_size - END.size - MAX_COMMENT - END64_LOCATOR.size)
    tail = read(tail_start, file_size - tail_start)
    # The comment after the end record may hold its signature too.
    at = tail.rfind(b"PK\x05\x06")
    while at >= 0 and (at + END.size > len(tail) or at + END.size + END.unpack_from(tail, at)[-1] != len(tail)):
        at = tail.rfind(b"PK\x05\x06", 0, at)
    if at < 0:
        raise ValueError("not a ZIP file, or its end is missing")
    *_, size, start, _ = END.unpack_from(tail, at)
    locator = at - END64_LOCATOR.size
    if locator >= 0 and tail[locator : locator + 4] == b"PK\x06\x07":
        end64 = END64_LOCATOR.unpack_from(tail, locator)[2]
        *_, size, start = END64.unpack(read(end64, END64.size))
    return start, size


def _wide_fields(extra: bytes, size: int, start: int, packed: int) -> tuple[int, int]:
    """Sizes and offsets that need 64 bits stand in an extra field, in this order."""
    at = 0
    while at + 4 <= len(extra):
        kind, length = struct.unpack_from("<2H", extra, at)
        if kind == 1:
            values = iter(struct.unpack_from(f"<{length // 8}Q", extra, at + 4))
            if size == 0xFFFFFFFF:
                next(values)
            packed = next(values) if packed == 0xFFFFFFFF else packed
            start = next(values) if start == 0xFFFFFFFF else start
        at += 4 + length
    return packed, start


def members(read: RangeReader, file_size: int) -> list[Member]:
    """All members in the order of the central directory."""
    start, size = _directory_place(read, file_size)
    directory, at, found = read(start, size), 0, []
    while at + ENTRY.size <= len(directory) and directory[at : at + 4] == b"PK\x01\x02":
        entry = ENTRY.unpack_from(directory, at)
        method, packed, full, local = entry[4], entry[8], entry[9], entry[16]
        name_end = at + ENTRY.size + entry[10]
        name = directory[at + ENTRY.size : name_end]
        packed, local = _wide_fields(directory[name_end : name_end + entry[11]], full, local, packed)
        found.append((name.decode("utf-8" if entry[3] & 0x800 else "cp437"), method, local, packed))
        at = name_end + entry[11] + entry[12]
    return [Member(name, method, local, packed) for name, method, local, packed in found]


def data_start(read: RangeReader, member: Member) -> Member:
    """``member`` with ``start`` moved from its local header to its data."""
    header = LOCAL.unpack(read(member.start, LOCAL.size))
    return member._replace(start=member.start + LOCAL.size + header[9] + header[10])
