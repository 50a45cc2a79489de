"""Readers for ZIP archives stored in a binary ``content`` column.

Members are streamed, so they can be any size, and entry names are treated as data, never as paths.
Extraction is all-or-nothing: if any entry fails to decompress or fails its checksum, the archive
yields only an ``error``. If entry names are duplicated, the last entry is used.
"""

from __future__ import annotations

import hashlib
import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Callable, Collection, Iterable, Iterator
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.expand import expand_rows
from quayside.sources.delimited import cut_at_records

CHUNK_BYTES = 16 << 20
# Buffer limit per archive during verification. Other members are decompressed again, one at a time.
_MAX_BUFFERED_BYTES = 64 << 20

# Exceptions the standard library raises for corrupt, encrypted or unsupported archives.
ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def archive_extract(
    archives: DataFrame,
    members: Collection[str] | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Extract one row per chunk of each ``member``'s ``content``, plus a status row per archive.

    ``chunk_no`` starts at 0, and a member's last chunk has its total ``n_bytes`` and MD5
    ``digest``. The status row has a null ``member``, and an ``error`` if the archive is unreadable.
    Directories are skipped. If ``members`` is given, other entries are verified but not returned.
    """

    def enumerate_chunks(chunks: Iterable[bytes]) -> Iterator[tuple]:
        n_bytes = 0
        digest = hashlib.md5(usedforsecurity=False)
        for chunk_no, (chunk, next_chunk) in enumerate(pairwise(chain(chunks, [None]))):
            n_bytes += len(chunk)
            digest.update(chunk)
            fingerprint = (
                (n_bytes, digest.hexdigest()) if next_chunk is None else (None, None)
            )
            yield chunk_no, chunk, *fingerprint

    fields = ["chunk_no int", "content binary", "n_bytes bigint", "digest string"]
    return _extract(archives, members, chunk_bytes, enumerate_chunks, fields)


def archive_csv_parts(
    archives: DataFrame, members: Collection[str], chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Like `archive_extract`, but each ``content`` is a standalone CSV file: the member's header
    followed by complete records. ``records_before`` is the record offset within the member.
    """
    fields = ["records_before bigint", "content binary"]
    return _extract(archives, members, chunk_bytes, cut_at_records, fields)


def fingerprint_members(
    chunks_df: DataFrame, *passthrough_cols: Column | str
) -> DataFrame:
    """Return each ``member``'s size and digest, hashing single-chunk members from ``content``."""
    digest = F.when(F.col("chunk_no") == 0, F.md5("content")).otherwise(F.col("digest"))
    last_chunks_df = chunks_df.dropna(subset="n_bytes")
    return last_chunks_df.select(
        *passthrough_cols, "member", "n_bytes", digest.alias("digest")
    )


def list_archive_entries(archives: DataFrame) -> DataFrame:
    """Return one row per archive with its ``entries``, including directories, or an ``error``.

    ``entries`` maps each name to ``n_bytes`` and ``sha256``. Members are streamed, not buffered.
    """

    def list_entries(content: bytes | None) -> list[tuple]:
        try:
            with zipfile.ZipFile(io.BytesIO(content)) as archive:
                entries = {
                    e.orig_filename: _fingerprint_entry(archive, e)
                    for e in archive.infolist()
                }
        except ZIP_ERRORS as error:
            return [(None, repr(error))]
        return [(entries, None)]

    ddl = "entries map<string, struct<n_bytes: bigint, sha256: binary>>, error string"
    return expand_rows(archives, ["content"], list_entries, ddl)


def verify_entry(archive: zipfile.ZipFile, entry: zipfile.ZipInfo) -> None:
    """Read an entry to the end so that ``zipfile`` verifies its checksum."""
    for _ in _iter_chunks(archive, entry):
        continue


def _extract(
    archives: DataFrame,
    members: Collection[str] | None,
    chunk_bytes: int,
    chunks_to_rows: Callable[[Iterable[bytes]], Iterator[tuple]],
    fields: list[str],
) -> DataFrame:
    null_fields = (None,) * (1 + len(fields))

    def extract(content: bytes | None) -> Iterator[tuple]:
        try:
            chunks_by_member = _verify_and_unpack(content, members, chunk_bytes)
        except ZIP_ERRORS as error:
            yield *null_fields, repr(error)
        else:
            yield *null_fields, None
            for name, chunks in chunks_by_member.items():
                yield from ((name, *row, None) for row in chunks_to_rows(chunks))

    ddl = ", ".join(["member string", *fields, "error string"])
    return expand_rows(archives, ["content"], extract, ddl)


def _verify_and_unpack(
    content: bytes | None, members: Collection[str] | None, chunk_bytes: int
) -> dict[str, Iterable[bytes]]:
    """Eagerly verify all entries and return the chunks of the requested members."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    chunks_by_member = {}
    remaining_bytes = _MAX_BUFFERED_BYTES
    for entry in archive.infolist():
        name = entry.orig_filename
        chunks = _iter_chunks(archive, entry, chunk_bytes)
        is_requested = not name.endswith("/") and (members is None or name in members)
        if is_requested and entry.file_size <= remaining_bytes:
            chunks = list(chunks)
            remaining_bytes = remaining_bytes - entry.file_size
        else:
            verify_entry(archive, entry)
        if is_requested:
            chunks_by_member[name] = chunks
    return chunks_by_member


def _iter_chunks(
    archive: zipfile.ZipFile, entry: zipfile.ZipInfo, chunk_bytes: int = 1 << 20
) -> Iterator[bytes]:
    """Yield an entry's content in chunks. An empty entry yields one empty chunk."""
    with archive.open(entry) as stream:
        yield stream.read(chunk_bytes)
        while chunk := stream.read(chunk_bytes):
            yield chunk


def _fingerprint_entry(
    archive: zipfile.ZipFile, entry: zipfile.ZipInfo
) -> tuple[int, bytes]:
    n_bytes, digest = 0, hashlib.sha256()
    for chunk in _iter_chunks(archive, entry):
        n_bytes += len(chunk)
        digest.update(chunk)
    return n_bytes, digest.digest()
