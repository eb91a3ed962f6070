"""A plain decoder of one topic record at a time, to compare the library's with."""

import struct

_DOUBLE = "<d"  # little-endian IEEE double


class Malformed(Exception):
    """A record that does not hold exactly one well-formed value."""


def _varint(buf: bytes, pos: int) -> tuple[int, int]:
    result = 0
    shift = 0
    while True:
        if pos >= len(buf):
            raise Malformed("truncated")
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if not b & 0x80:
            break
        shift += 7
        if shift > 63:
            raise Malformed("bad_varint")
    if result >> 64:
        raise Malformed("bad_varint")
    return (result >> 1) ^ -(result & 1), pos


def decode_record(buf: bytes, fields: list[tuple[str, str]]) -> list:
    """Decode one bare record into a list of field values (timestamps as
    epoch microseconds). Raises :class:`Malformed` with a reason."""
    pos = 0
    out = []
    for _, kind in fields:
        if kind == "opt_double":
            idx, pos = _varint(buf, pos)
            if idx == 0:
                out.append(None)
                continue
            if idx != 1:
                raise Malformed("bad_union_index")
            kind = "double"
        if kind in ("long", "int", "ts"):
            v, pos = _varint(buf, pos)
            if kind == "int" and not -(2**31) <= v < 2**31:
                raise Malformed("int_out_of_range")
            if kind == "ts" and not -(2**63) <= v * 1000 < 2**63:
                raise Malformed("timestamp_out_of_range")
            out.append(v * 1000 if kind == "ts" else v)
        elif kind == "double":
            if pos + 8 > len(buf):
                raise Malformed("truncated")
            out.append(struct.unpack_from(_DOUBLE, buf, pos)[0])
            pos += 8
        elif kind == "string":
            n, pos = _varint(buf, pos)
            if n < 0:
                raise Malformed("negative_length")
            if pos + n > len(buf):
                raise Malformed("truncated")
            try:
                out.append(bytes(buf[pos:pos + n]).decode("utf-8"))
            except UnicodeDecodeError as exc:
                raise Malformed("bad_utf8") from exc
            pos += n
    if pos != len(buf):
        raise Malformed("trailing_bytes")
    return out
