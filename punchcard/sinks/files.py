"""Writing one file per row from the executors, atomically.

Reports are documents (a Markdown text or an Excel workbook per class and
week). Each task writes its rows' files through ``pyarrow.fs``, which reaches
local, HDFS and object-store paths alike: the bytes go to a temporary name
in the target folder first and are then moved onto the final name, so a
retried or stopped task never leaves a half-written report visible, and a
retry simply replaces the file.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchcard.workers import ship_by_value

ship_by_value(__name__)

WRITTEN_SCHEMA = "path string, bytes long"


def _full_uri(root: str) -> str:
    """``file:/folder``, as Spark may name a local folder, with the slashes that a URI needs."""
    return re.sub(r"^file:/(?!//)/*", "file:///", root)


def _writer(root: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs as pafs

        has_scheme = re.match(r"[a-z][a-z0-9+.-]*:", root)
        filesystem, base = pafs.FileSystem.from_uri(_full_uri(root)) if has_scheme else (pafs.LocalFileSystem(), root)
        made: set[str] = set()
        for batch in batches:
            out = []
            for rel, content in zip(batch["rel_path"], batch["content"]):
                data = content.encode("utf-8") if isinstance(content, str) else bytes(content)
                target = f"{base.rstrip('/')}/{rel}"
                folder = target.rsplit("/", 1)[0]
                if folder not in made:
                    filesystem.create_dir(folder, recursive=True)
                    made.add(folder)
                tmp = f"{folder}/.tmp-{uuid.uuid4().hex}"
                with filesystem.open_output_stream(tmp) as f:
                    f.write(data)
                filesystem.move(tmp, target)
                out.append((target, len(data)))
            yield pd.DataFrame(out, columns=["path", "bytes"])

    return write


def write_files(docs: DataFrame, root: str) -> DataFrame:
    """Write each row's ``content`` to ``root/rel_path``; returns the written paths and sizes.

    ``docs`` holds ``rel_path`` (string) and ``content`` (string or binary).
    The result is lazy: the files are written when it is evaluated.
    """
    return docs.select("rel_path", "content").mapInPandas(_writer(root), WRITTEN_SCHEMA)


def safe_name(c) -> F.Column:
    """A path component from free text: separators and control characters replaced."""
    return F.regexp_replace(c, r"[/\\\p{Cc}:*?\"<>|]", "_")
