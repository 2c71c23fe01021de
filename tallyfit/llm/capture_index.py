"""A global index of web captures, built with an external merge sort.

1. Each task that reads an archive sorts its captures into runs of bounded size.
2. Range boundaries are sampled from the keys and partition every run into the same key ranges.
3. One task per range merges its slice of every run with a loser tree.

Captures are sorted by URL key and time, then by page id and archive location to make keys unique.
This avoids skew: a URL with many captures is spread across multiple ranges.
"""

import math
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyfit.llm.arrays import as_list, run_starts
from tallyfit.llm.frames import chunked_udf, sample_rows, stored, clean_text_column
from tallyfit.session import get_shuffle_partitions
from tallyfit.sources.tables import create_local_df

PASSTHROUGH_COLUMNS = (
    "record_type payload_digest payload_bytes refers_to file offset length".split()
)
SAMPLES_PER_RANGE = 20
URL_PATTERN = re.compile(
    r"(?:([a-z][a-z0-9+.-]*)://)?(?:[^/?#@]*@)?([^/?#]*?)(?::(\d+))?"
    r"(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?",
    re.DOTALL,
)
DEFAULT_PORTS = {"http": "80", "https": "443"}


def url_key(url: str) -> str:
    """Canonicalize a URL into a sortable SURT-style key: ``com,example,blog)/path?a=1&b=2``.

    Ignores case, scheme, user, ``www``, default port, trailing slash, fragment and parameter order.
    """
    scheme, host, port, path, query = URL_PATTERN.fullmatch(url.strip().lower()).groups(
        ""
    )
    labels = re.sub(r"^www\d*\.", "", host.rstrip(".")).split(".")
    host_key = host if labels[-1].isdigit() else ",".join(reversed(labels))
    host_key += f":{port}" if port not in ("", DEFAULT_PORTS.get(scheme)) else ""
    sorted_query = "?" + "&".join(sorted(query.split("&"))) if query else ""
    return f"{host_key}){path.rstrip('/') or '/'}{sorted_query}"


def merge_runs(runs: Iterable[Iterable]) -> Iterator:
    """Merge k sorted runs with a loser tree, in about log2(k) comparisons per item.

    Each internal node stores the losing run, so the winning run's next item is only compared along
    its path to the root. The merge is stable: ties go to the earlier run.
    """
    iterators = [iter(run) for run in runs]
    sentinel = object()
    heads = [next(iterator, sentinel) for iterator in iterators]
    k = len(iterators)

    def precedes(a: int, b: int) -> bool:
        return heads[b] is sentinel or (
            heads[a] is not sentinel and (heads[a], a) < (heads[b], b)
        )

    winners = [0] * k + list(range(k))
    losers = [0] * k
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node : 2 * node + 2]
        winners[node], losers[node] = (a, b) if precedes(a, b) else (b, a)
    winner = winners[1] if k else None
    while k and heads[winner] is not sentinel:
        yield heads[winner]
        heads[winner] = next(iterators[winner], sentinel)
        node = winner + k
        while node := node // 2:
            if precedes(losers[node], winner):
                winner, losers[node] = losers[node], winner


def build_capture_index(captures: DataFrame, run_size: int = 100_000) -> DataFrame:
    """Globally sort the rows of ``warc.read_archives`` and number each URL's captures.

    Adds ``url_key``, ``position`` (global, 0-based), ``capture_no`` (per URL key, 1-based) and
    ``changed`` (whether the payload differs from the previous capture's). A run holds at most
    ``run_size`` captures, and a range roughly as many. Nulls sort first, duplicate rows are kept,
    payloads and other columns are dropped, and empty input produces an empty index.
    """
    spark = captures.sparkSession
    entries = _build_index_entries(captures)
    runs = stored(_build_sorted_runs(entries, run_size), "capture-runs")
    n_ranges = max(get_shuffle_partitions(spark), math.ceil(runs.count() / run_size))
    sample = sorted(
        as_list(sample_rows(runs, SAMPLES_PER_RANGE * n_ranges, "key", F.col("key")))
    )
    boundaries = spark.sparkContext.broadcast(
        sample[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]
    )

    def assign_ranges(keys: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_right(boundaries.value, key) for key in as_list(keys)], pa.int32()
        )

    added_fields = StructType.fromDDL(
        "part int, position long, capture_no long, changed boolean"
    )
    merged = (
        runs.withColumn("part", chunked_udf(assign_ranges, "int")("key"))
        .repartitionById(n_ranges, "part")
        .groupBy("part")
        .applyInArrow(
            _merge_range, StructType([*entries.drop("key").schema, *added_fields])
        )
    )
    return _apply_range_offsets(stored(merged, "capture-index"))


def _build_index_entries(captures: DataFrame) -> DataFrame:
    """Select the index columns and add a ``key`` that sorts lexicographically in index order."""
    url_key_udf = chunked_udf(
        lambda urls: pa.array(map(url_key, as_list(urls)), pa.string()), "string"
    )

    def to_sortable_hex(name: str):
        return F.coalesce(
            F.lpad(F.hex(F.col(name).bitwiseXOR(-(2**63))), 16, "0"), F.lit("")
        )

    key_parts = [
        "url_key",
        clean_text_column("date"),
        to_sortable_hex("page_id"),
        clean_text_column("file"),
        to_sortable_hex("offset"),
    ]
    return captures.select(
        url_key_udf(clean_text_column("url")).alias("url_key"),
        "date",
        "page_id",
        "url",
        *PASSTHROUGH_COLUMNS,
    ).withColumn("key", F.concat_ws("\0", *key_parts))


def _build_sorted_runs(entries: DataFrame, run_size: int) -> DataFrame:
    """Sort each partition into runs, adding a ``run`` id and the index within it (``place``)."""

    def sort_run(run: pa.Table) -> list[pa.RecordBatch]:
        run_ids = pa.repeat(run["run"][0], len(run))
        run = run.drop_columns("run").sort_by("key").append_column("run", run_ids)
        return run.append_column("place", pa.array(np.arange(len(run)))).to_batches()

    def split_into_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            while sum(map(len, buffer)) >= run_size:
                table = pa.Table.from_batches(buffer)
                yield from sort_run(table[:run_size])
                buffer = table[run_size:].to_batches()
        if sum(map(len, buffer)):
            yield from sort_run(pa.Table.from_batches(buffer))

    indexed_df = entries.withColumn("run", F.monotonically_increasing_id())
    return indexed_df.mapInArrow(
        split_into_runs, StructType([*indexed_df.schema]).add("place", "long")
    )


def _merge_range(entries: pa.Table) -> pa.Table:
    """Merge the sorted runs of one key range and number the captures within that range."""
    # The shuffle may deliver rows in any order; this restores the runs without comparing keys.
    entries = entries.sort_by([("run", "ascending"), ("place", "ascending")])
    keyed_rows = zip(
        as_list(entries["key"]), range(len(entries)), as_list(entries["run"])
    )
    runs = [list(run) for _, run in groupby(keyed_rows, key=lambda entry: entry[2])]
    merged = entries.take([row for _, row, _ in merge_runs(runs)])

    position = np.arange(len(merged))
    url_starts = run_starts(merged["url_key"].to_numpy())
    capture_no = (
        position + 1 - np.repeat(url_starts, np.diff(url_starts, append=len(merged)))
    )
    changed = capture_no == 1
    changed[run_starts(merged["payload_digest"].to_numpy())] = True
    output = merged.drop_columns(["key", "run", "place"])
    added_columns = {"position": position, "capture_no": capture_no, "changed": changed}
    return pa.table(dict(zip(output.column_names, output.columns)) | added_columns)


def _apply_range_offsets(merged: DataFrame) -> DataFrame:
    """Make positions, capture numbers and change flags global, using each range's last row."""
    last_row = F.max_by(
        F.struct("position", "url_key", "capture_no", "payload_digest"), "position"
    )
    range_offsets, state = [], (0, None, 0, None)
    range_ends = sorted(merged.groupBy("part").agg(last_row).collect())
    for part, (position, url, capture_no, digest) in range_ends:
        range_offsets.append((part, *state))
        offset, last_url, last_captures, _ = state
        state = (
            offset + position + 1,
            url,
            capture_no + last_captures * (url == last_url),
            digest,
        )
    schema = (
        "part int, before long, last_url string, last_captures long, last_digest string"
    )
    is_same_url = "url_key <=> last_url"
    is_unchanged = f"{is_same_url} AND position = 0 AND payload_digest <=> last_digest"
    return merged.join(
        F.broadcast(create_local_df(merged.sparkSession, range_offsets, schema)), "part"
    ).selectExpr(
        "before + position AS position",
        "url_key",
        f"capture_no + IF({is_same_url}, last_captures, 0) AS capture_no",
        f"changed AND NOT ({is_unchanged}) AS changed",
        "date",
        "page_id",
        "url",
        *PASSTHROUGH_COLUMNS,
    )
