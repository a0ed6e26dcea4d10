"""Find credentials in texts, and tell live ones from examples by who else has them.

Patterns find assigned values, access keys and hexadecimal keys. Random-looking strings
without such a mark are candidates only. All found values are then counted over the whole
corpus by the distinct texts and owners that hold them: a value in a few texts of a few
owners looks live, one that many texts or owners have was copied from an example. A live-looking candidate counts
as a secret; what a pattern found stays one in any case.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.llm.words import text_chunks
from newsloom.sources.storage import cut_lineage

KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS, _HEX, _RUN = re.compile(r"AKIA[A-Z0-9]+"), re.compile(r"[0-9a-f]+"), re.compile(r"[A-Za-z0-9+/_-]{20,}")
_HINTS = (b"passw", b"secret", b"token", b"api")
_IN_RUN = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"))
_FOUND = "array<struct<kind:int,start:bigint,end:bigint,value:bigint>>"


def looks_random(run: str, least_bits: float = 3.5) -> bool:
    """Letters and at least three digits, spread widely enough over the characters."""
    if sum(map(str.isdigit, run)) < 3 or not any(map(str.isalpha, run)):
        return False
    return -sum(n / len(run) * math.log2(n / len(run)) for n in Counter(run).values()) >= least_bits


def spans_in(text: str, marked: bool, runs: bool) -> list[tuple[int, int, int, str]]:
    """(kind, start, end, value) of all spans, by start and kind; candidates lie outside the others."""
    found = []
    if marked:
        found += [(0, *m.span(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if runs:
        found += [(1, *m.span(), m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
        found += [(2, *m.span(), m[0]) for m in _HEX.finditer(text) if len(m[0]) >= 24]
        taken = sorted((a, b) for _, a, b, _ in found)
        place, last = 0, 0  # spans that start before the run's end, and how far they reach
        for m in _RUN.finditer(text):
            while place < len(taken) and taken[place][0] < m.end():
                last, place = max(last, taken[place][1]), place + 1
            if last <= m.start() and looks_random(m[0]):
                found.append((3, *m.span(), m[0]))
    return sorted(found, key=lambda s: (s[1], s[0]))


def scan_texts(docs: DataFrame, id_col: str, text_col: str, owner_col: str | None) -> DataFrame:
    """``(id, owner, text_key, found, row)`` for every text; ``found`` holds spans and value hashes."""
    owner = F.col(owner_col).cast("string") if owner_col else F.lit(None).cast("string")

    def scan(batches):
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column(1)):
                inside = np.append(_IN_RUN[data], False)
                border = np.zeros(len(inside), bool)
                border[offsets] = True
                starts = np.flatnonzero(inside & (border | ~np.roll(inside, 1)))
                stops = np.flatnonzero(inside[:-1] & (border[1:] | ~inside[1:])) + 1
                long_runs = starts[stops - starts >= 20]
                runs = np.bincount(np.searchsorted(offsets, long_runs, "right") - 1, minlength=end - first) if len(long_runs) else np.zeros(end - first)
                whole, rows = data.tobytes(), []
                for a, b, n in zip(offsets[:-1].tolist(), offsets[1:].tolist(), runs.tolist()):
                    own = whole[a:b]
                    lower = own.lower()
                    marked = any(h in lower for h in _HINTS)
                    spans = spans_in(own.decode("utf-8"), marked, n > 0) if marked or n else []
                    rows.append([{"kind": k, "start": s, "end": e, "value": _value_hash(v)} for k, s, e, v in spans])
                found = pa.array(rows, pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.int64())])))
                part = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), part.column(3), found], ["id", "owner", "text_key", "found"])

    rows = docs.select(id_col, text_col, owner.alias("owner"), F.xxhash64(text_col).alias("text_key")).mapInArrow(
        scan, f"id {docs.schema[id_col].dataType.simpleString()}, owner string, text_key long, found {_FOUND}"
    )
    return cut_lineage(rows).withColumn("row", F.monotonically_increasing_id())


def _value_hash(value: str) -> int:
    return int.from_bytes(hashlib.blake2b(value.encode(), digest_size=8).digest(), "big", signed=True)


def value_owners(found: DataFrame) -> DataFrame:
    """Distinct texts and owners that hold each value: ``(value, texts, owners)``."""
    held = found.select("value", F.coalesce("owner", F.lit("")).alias("owner"), "text_key").distinct()
    by_owner = held.groupBy("value", "owner").agg(F.count("*").alias("texts"))
    return by_owner.groupBy("value").agg(F.sum("texts").alias("texts"), F.count("*").alias("owners"))


def find_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str | None = "source", max_owners: int = 2,
    max_texts: int = 10,
) -> DataFrame:
    """All secrets of every text; one row per input row.

    Returns the id, ``text_key`` (a hash of the text) and ``secrets``, an array by start of
    ``kind`` (see ``KINDS``), ``start``, ``end`` (code points, end exclusive), ``owners`` and
    ``live``: at most ``max_owners`` owners hold the value, in ``max_texts`` texts or fewer. A null or empty text has none,
    and a null owner is one owner. Copies of a text count once for each owner. Other
    columns are ignored.
    """
    rows = scan_texts(docs, id_col, text_col, owner_col)
    found = rows.where(F.size("found") > 0).select("row", "owner", "text_key", F.explode("found").alias("f")).select("row", "owner", "text_key", "f.*")
    judged = found.join(value_owners(found), "value").withColumn("live", (F.col("owners") <= max_owners) & (F.col("texts") <= max_texts))
    judged = judged.where(F.col("live") | (F.col("kind") < 3))
    secret = F.struct("start", "kind", "end", "owners", "live")
    by_row = judged.groupBy("row").agg(F.array_sort(F.collect_list(secret)).alias("secrets"))
    none = F.array().cast("array<struct<start:bigint,kind:int,end:bigint,owners:bigint,live:boolean>>")
    some = rows.where(F.size("found") > 0).join(by_row, "row", "left").select("id", "text_key", F.coalesce("secrets", none).alias("secrets"))
    clean = rows.where(F.size("found") == 0).select("id", "text_key", none.alias("secrets"))
    return some.union(clean).withColumnRenamed("id", id_col)


def secret_digests(secrets: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts by kind, a digest of the pattern-found spans and a list of all spans."""
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    written = lambda s: F.concat_ws(":", name(s), s["start"].cast("string"), s["end"].cast("string"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = F.array_join(F.transform(F.filter("secrets", lambda s: s["kind"] < 3), written), ",")
    return secrets.select(
        id_col, count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(F.encode(base, "UTF-8"), 256).alias("base_sha256"), F.array_join(F.transform("secrets", written), ",").alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"),
    )


def without_spans(text: str, bounds: np.ndarray, mask: str) -> str:
    """``text`` with ``mask`` in place of each span; ``bounds`` holds start, end, start, end and so on."""
    parts, at = [], 0
    for start, end in zip(bounds[::2].tolist(), bounds[1::2].tolist()):
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str | None = "source", mask: str = "[secret]") -> DataFrame:
    """The input rows with every secret in the text replaced by ``mask``; no row is dropped.

    Only texts with a secret leave the JVM, and each is rebuilt in one pass, however many
    it has.
    """

    @F.pandas_udf("string")
    def masked(texts: pd.Series, bounds: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else without_spans(t, b, mask) for t, b in zip(texts, bounds)], dtype=object)

    spans = find_secrets(docs, id_col, text_col, owner_col).where(F.size("secrets") > 0).dropDuplicates(["text_key"])
    bounds = F.flatten(F.transform("secrets", lambda s: F.array(s["start"], s["end"])))
    spans = spans.select("text_key", bounds.alias("bounds"))
    fields = [F.col("`" + c.replace("`", "``") + "`") for c in docs.columns]
    joined = docs.select(F.struct(*fields).alias("row"), F.xxhash64(text_col).alias("text_key")).join(spans, "text_key", "left")
    text = F.col("row").getField(text_col)
    hidden = F.coalesce(masked(F.when(F.col("bounds").isNotNull(), text), F.col("bounds")), text)
    return joined.select(*(hidden.alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in docs.columns))
