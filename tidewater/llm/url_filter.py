"""Judging URLs by a sorted array of rule digests.

Rules are kept on disk as sorted 64-bit xxHash digests beside their full strings. Every task
maps these files into memory, looks up all host and path beginnings of its URLs by binary
search at once, and compares the stored string, so that equal digests can't mislead.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def store_rules(rules: DataFrame) -> str:
    """Ships ``rules`` (rule, allow) to all executors as a digest array; returns its name.

    Spark sorts the rules and the driver writes them to disk as they come, so their number
    is bounded by the executors' disks and not by anyone's memory.
    """
    name = f"url-rules-{uuid.uuid4().hex}"
    folder = tempfile.mkdtemp(prefix="rules-")
    files = {part: os.path.join(folder, f"{name}.{part}") for part in ("digests", "ends", "strings", "allow")}
    handles = {part: open(path, "wb") for part, path in files.items()}
    end = 0
    for digest, rule, allow in rules.select(F.xxhash64("rule").alias("digest"), F.col("rule").cast("binary"), "allow").orderBy("digest").toLocalIterator():
        end += len(rule)
        handles["digests"].write(np.int64(digest).tobytes())
        handles["ends"].write(np.int64(end).tobytes())
        handles["strings"].write(rule)
        handles["allow"].write(b"\1" if allow else b"\0")
    for part, path in files.items():
        handles[part].close()
        rules.sparkSession.sparkContext.addFile(path)
    return name


class RuleArray:
    """The mapped files of :func:`store_rules`."""

    def __init__(self, name: str):
        def mapped(part: str, kind: type) -> np.ndarray:
            path = SparkFiles.get(f"{name}.{part}")
            return np.memmap(path, kind, "r") if os.path.getsize(path) else np.empty(0, kind)

        self.digests, self.ends = mapped("digests", np.int64), mapped("ends", np.int64)
        self.strings, self.allow = mapped("strings", np.uint8), mapped("allow", np.uint8)

    def find(self, digests: np.ndarray, string_at) -> Iterator[tuple[int, bool]]:
        """(position, allow) of each looked-up digest whose string, ``string_at(position)``, is a rule."""
        first = np.searchsorted(self.digests, digests, "left")
        last = np.searchsorted(self.digests, digests, "right")
        for i in np.flatnonzero(first < last):
            for at in range(first[i], last[i]):
                start = self.ends[at - 1] if at else 0
                if self.strings[start:self.ends[at]].tobytes() == string_at(i):
                    yield int(i), bool(self.allow[at])
                    break


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` ('allow' or 'block').

    ``rules`` has (host, path, allow): a rule fits its host and all subdomains where the
    URL's path starts with the rule's. The longest rule wins, and ``default`` is the verdict
    where none fits. The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with
    ASCII letters in lower case; the path from there to ``?`` or ``#``. A null URL, or one
    without ``://``, has an empty host and path and fits no rule. Repeated pages are judged
    alike, repeated rules count once (block wins over allow), and columns that are named like
    the results are replaced.
    """
    spark = pages.sparkSession
    spelled = rules.where("host is not null").select(
        F.translate("host", UPPER, LOWER).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "allow")
    distinct = spelled.groupBy(F.concat("host", "path").alias("rule")).agg(F.min("allow").alias("allow"))
    name = store_rules(distinct)
    labels = [r[0] for r in spelled.select(F.size(F.split("host", r"\.", -1))).distinct().collect()]
    lengths = [r[0] for r in spelled.select(F.char_length("path")).distinct().collect()]

    new = ("host", "path", "rule", "verdict")
    url = F.coalesce(F.col(url_col), F.lit(""))
    parts = pages.select(*(c for c in pages.columns if c not in new),
                         F.translate(F.regexp_extract(url, URL_PARTS, 1), UPPER, LOWER).alias("host"),
                         F.regexp_extract(url, URL_PARTS, 2).alias("path"))
    # Only beginnings that are as long as some rule's can fit one.
    host_ends = F.array_compact(F.array(*(F.when(F.size(F.split("host", r"\.", -1)) >= n, F.substring_index("host", ".", -n)) for n in labels)))
    path_starts = F.array_compact(F.array(*(F.when(F.char_length("path") >= n, F.substring("path", 1, n)) for n in lengths)))
    tried = F.flatten(F.transform(host_ends, lambda h: F.transform(path_starts, lambda p: F.concat(h, p))))
    sought = parts.withColumn("__tried", F.when(F.col("host") != "", tried).otherwise(F.array().cast("array<string>")))
    sought = sought.withColumn("__digests", F.transform("__tried", lambda x: F.xxhash64(x)))
    kept = parts.columns
    schema = sought.select(*kept, F.lit("").alias("rule"), F.lit("").alias("verdict")).schema
    for field in schema:
        field.nullable = True

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = RuleArray(name)
        for batch in batches:
            tried, digests = batch.column(len(kept)), batch.column(len(kept) + 1)
            row_of = np.repeat(np.arange(len(batch)), np.diff(digests.offsets.to_numpy()))
            strings = tried.flatten()
            found: list[str | None] = [None] * len(batch)
            verdict = [default] * len(batch)
            for i, allow in known.find(digests.flatten().to_numpy(zero_copy_only=False), lambda i: strings[i].as_py().encode()):
                row, rule = row_of[i], strings[i].as_py()
                if found[row] is None or len(rule) > len(found[row]):
                    found[row], verdict[row] = rule, "allow" if allow else "block"
            columns = [batch.column(i) for i in range(len(kept))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found, pa.string()), pa.array(verdict, pa.string())], schema.names)

    return sought.mapInArrow(judge, schema)
