"""Multi-member gzip files with random access to each member by offset and length."""

import gzip
import hashlib
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from urllib.parse import urlsplit

from pyarrow import fs
from pyspark.sql import SparkSession

from sproutline.sources import storage

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_COMPRESSION_LEVEL = 6


@dataclass(frozen=True)
class MemberFolder:
    """A shared directory that tasks access through Arrow, as Spark has no byte-range reader."""

    uri: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "MemberFolder":
        parts = urlsplit(storage.qualify_path(spark, path))
        return cls(
            f"{_ARROW_SCHEMES.get(parts.scheme, parts.scheme)}://{parts.netloc}{parts.path}"
        )

    def write(self, members: Iterable[tuple[bytes, dict]], suffix: str) -> list[dict]:
        """Write members to one file and return their metadata with ``file, offset, length`` added.

        Data goes to a temporary file that is renamed to its content hash once complete. Task
        retries are therefore idempotent, and readers never see a partial write.
        """
        filesystem, directory = fs.FileSystem.from_uri(self.uri)
        filesystem.create_dir(directory)
        temp_path = posixpath.join(directory, f"_{uuid.uuid4().hex}")
        digest = hashlib.sha256()
        entries = []
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            for content, metadata in members:
                member = gzip.compress(content, _COMPRESSION_LEVEL, mtime=0)
                entries.append(
                    {**metadata, "offset": stream.tell(), "length": len(member)}
                )
                stream.write(member)
                digest.update(member)
        filename = f"{digest.hexdigest()[:32]}{suffix}"
        filesystem.move(temp_path, posixpath.join(directory, filename))
        return [{**metadata, "file": filename} for metadata in entries]

    def read(self, locations: Iterable[dict]) -> Iterator[tuple[dict, bytes]]:
        """Yield each ``file, offset, length`` location with its decompressed content.

        Consecutive locations share a file handle if the file matches, and a single read if the
        byte range also matches.
        """
        filesystem, directory = fs.FileSystem.from_uri(self.uri)
        for filename, file_locations in groupby(locations, itemgetter("file")):
            with filesystem.open_input_file(
                posixpath.join(directory, filename)
            ) as stream:
                for (length, offset), range_locations in groupby(
                    file_locations, itemgetter("length", "offset")
                ):
                    content = gzip.decompress(stream.read_at(length, offset))
                    yield from ((location, content) for location in range_locations)
