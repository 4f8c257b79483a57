"""URL allow and block lists: sorted 64-bit digests in a memory-mapped file, probed by binary search."""

from __future__ import annotations

import os
import tempfile
from functools import lru_cache
from uuid import uuid4

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from .text import LOWER

RULE = np.dtype([("digest", "<u8"), ("start", "<u8"), ("length", "<u4"), ("verdict", "u1")])
ALLOW, BLOCK, LISTED = range(3)
#: A list beyond this many entries is refused: every executor keeps a copy of the file.
MAX_ENTRIES = 100_000_000


def split_url(url: str | None) -> tuple[str, str]:
    """Host (ASCII letters lower-cased) and path of a URL; both empty for NULL or without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    end = min((i for i in map(rest.find, "?#") if i >= 0), default=len(rest))
    rest = rest[:end]
    cut = rest.find("/") if "/" in rest else end
    return rest[:cut].encode().translate(LOWER).decode(), rest[cut:]


def write_digests(entries: dict[str, int], folder: str) -> str:
    """Write ``entries`` (``host/path`` to verdict) sorted by digest, with their strings behind the table."""
    if len(entries) > MAX_ENTRIES:
        raise ValueError(f"{len(entries)} entries; a list may have {MAX_ENTRIES}")
    strings = [x.encode() for x in entries]
    table = np.zeros(len(strings), RULE)
    table["digest"] = [xxhash.xxh64_intdigest(x) for x in strings]
    table["length"] = [len(x) for x in strings]
    table["start"] = np.cumsum(table["length"], dtype=np.uint64) - table["length"]
    table["verdict"] = list(entries.values())
    path = os.path.join(folder, f"urls-{uuid4().hex}.bin")
    with open(path, "wb") as file:
        file.write(len(table).to_bytes(8, "little"))
        file.write(np.sort(table, order="digest").tobytes())
        file.writelines(strings)
    return path


class DigestList:
    """A mapped file of entries; ``lengths`` are the path lengths that occur in it."""

    def __init__(self, path: str):
        size = int(np.fromfile(path, "<u8", 1)[0])
        self.table = np.memmap(path, RULE, "r", 8, (size,)) if size else np.zeros(0, RULE)
        self.digests = np.ascontiguousarray(self.table["digest"])
        self.text = np.memmap(path, np.uint8, "r", 8 + size * RULE.itemsize) if size else b""
        self.lengths = sorted({len(e) - e.find(b"/") for e in map(self.entry, range(size))})

    def entry(self, i: int) -> bytes:
        start = int(self.table["start"][i])
        return bytes(self.text[start : start + int(self.table["length"][i])])

    def verdicts(self, urls: list[tuple[str, str]]) -> list[tuple[str | None, str]]:
        """Rule and verdict of each (host, path)."""
        probes, owner = [], []
        for i, (host, path) in enumerate(urls):
            part = host
            while part:
                for n in self.lengths:
                    if n <= len(path.encode()):
                        probes.append(part.encode() + path.encode()[:n])
                        owner.append(i)
                part = part.partition(".")[2]
        wanted = np.fromiter(map(xxhash.xxh64_intdigest, probes), np.uint64, len(probes))
        first = np.searchsorted(self.digests, wanted)
        last = np.searchsorted(self.digests, wanted, side="right")
        best: dict[int, tuple[int, str, int]] = {}
        listed = set()
        for hit in np.flatnonzero(last > first):
            for at in range(first[hit], last[hit]):
                if self.entry(at) != probes[hit]:
                    continue  # another string with the same digest
                verdict = int(self.table["verdict"][at])
                if verdict == LISTED:
                    listed.add(owner[hit])
                else:
                    best[owner[hit]] = max(best.get(owner[hit], (0, "", 0)), (len(probes[hit]), probes[hit].decode(), verdict))
        return [(best[i][1], "block" if best[i][2] == BLOCK else "allow") if i in best else (None, "block" if i in listed else "allow") for i in range(len(urls))]


@lru_cache(maxsize=4)
def digest_list(path: str) -> DigestList:
    return DigestList(path)


def url_verdicts(spark: SparkSession, url: Column, rules: dict[str, str], blocklist: list[str]) -> Column:
    """Struct of ``host``, ``path``, ``rule`` and ``verdict`` for each URL.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``, ``blocklist`` has further blocked
    ``host/path`` entries. An entry fits its host and all subdomains if the URL's path
    starts with the entry's. The longest rule decides; without a rule, a URL on the
    blocklist is blocked (rule NULL) and any other allowed. NULL URLs and those without
    ``://`` have an empty host and path and are allowed. Every executor gets a copy of the
    file through Spark and maps it into memory, so its workers share the pages.
    """
    entries = dict.fromkeys(blocklist, LISTED) | {rule: BLOCK if verdict == "block" else ALLOW for rule, verdict in rules.items()}
    path = write_digests(entries, tempfile.mkdtemp(prefix="url-digests-"))
    spark.sparkContext.addFile(path)
    name = os.path.basename(path)

    @F.arrow_udf("host string, path string, rule string, verdict string")
    def judge(urls: pa.Array) -> pa.Array:
        split = [split_url(u) for u in urls.to_pylist()]
        judged = digest_list(SparkFiles.get(name)).verdicts(split)
        columns = [*zip(*split, strict=True), *zip(*judged, strict=True)] if split else [[]] * 4
        return pa.StructArray.from_arrays([pa.array(x, pa.string()) for x in columns], ["host", "path", "rule", "verdict"])

    return judge(url)
