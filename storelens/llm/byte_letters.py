"""The printable letters that byte-level BPE vocabularies use for raw bytes."""

from __future__ import annotations


def byte_letters() -> dict[int, str]:
    """Letter of each byte: printable Latin-1 bytes stand for themselves, the others follow from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}
