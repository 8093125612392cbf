"""Rebuild conversations from messages that quote each other.

A reply repeats part of the message it answers behind ``>`` marks. Quoted
passages are stripped of their marks, normalised and hashed, and looked up
among the passages that messages wrote themselves. Where several messages wrote
a passage, the latest one before the reply counts. The message with the longest
passage in common is the one replied to. Replies chain messages to
conversations, which are returned without the quotes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelscope.llm.shared import components, keep
from labelscope.llm.text_arrays import slices

_MARKS = re.compile(r"^(?:[ \t]*>)+ ?")
_OTHER = re.compile(r"[\W_]+")


def by_level(text: str | None) -> list[tuple[int, str]]:
    """Cut a message into runs of lines with the same number of quote marks.

    A line that ends in a colon right before a deeper quote introduces it ("X
    wrote:") and belongs to neither.
    """
    runs: list[tuple[int, list[str]]] = []
    for line in (text or "").splitlines():
        marks = _MARKS.match(line)
        level, line = (marks[0].count(">"), line[marks.end() :]) if marks else (0, line)
        if runs and runs[-1][0] == level:
            runs[-1][1].append(line)
            continue
        if runs and runs[-1][0] < level:
            last = runs[-1][1]
            while last and not last[-1].strip():
                last.pop()
            if last and last[-1].rstrip().endswith(":"):
                last.pop()
        runs.append((level, [line]))
    return [(level, "\n".join(lines)) for level, lines in runs if any(map(str.strip, lines))]


def passages(text: str) -> dict[int, int]:
    """Hash and length of the whole text, of its paragraphs and of its lines.

    Only letters and digits count, without regard to case, so that a mail
    program's line breaks do not matter for a paragraph. A passage without any,
    such as a lone emoji, counts as it is without its white space.
    """
    out = {}
    for part in {text, *re.split(r"\n[ \t]*\n", text), *text.split("\n")}:
        plain = _OTHER.sub("", part).lower() or "".join(part.split())
        if plain:
            out[xxhash.xxh3_64_intdigest(plain) - (1 << 63)] = len(plain)
    return out


def latest_authors(each: DataFrame) -> DataFrame:
    """Find, for every quoted passage, the latest earlier message that wrote it.

    ``each`` has message_id, level (0 for own passages), hash and chars. The
    passages are sorted by hash and message over all tasks, so the author is the
    last one before the quote. Where a hash goes on from an earlier range of the
    order, that range's last author counts: one row per range is collected, and
    a passage that very many messages share is spread over ranges.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, rows = TaskContext.get().partitionId(), None, 0
        names = ["part", "message_id", "level", "hash", "chars", "author_id"]
        for batch in batches:
            if not batch.num_rows:
                continue
            rows += batch.num_rows
            ids, levels, hashes = (batch.column(n).to_numpy() for n in ("message_id", "level", "hash"))
            at = np.maximum.accumulate(np.where(levels == 0, np.arange(len(ids)), -1))
            known = (at >= 0) & (hashes[at] == hashes)
            authors = ids[at]
            if last:
                carried = (at < 0) & (hashes == last[0])
                authors, known = np.where(carried, last[1], authors), known | carried
            if at[-1] >= 0:
                last = int(hashes[at[-1]]), int(ids[at[-1]])
            found = pa.record_batch(
                [pa.array(np.full(len(ids), part, np.int32)), *(batch.column(n) for n in names[1:5]), pa.array(authors, mask=~known)], names
            )
            yield found.filter(pa.array(levels > 0))
        if rows:
            end = {"part": part, "message_id": None, "level": 0, "hash": last and last[0], "chars": 0, "author_id": last and last[1]}
            yield pa.RecordBatch.from_pylist([end], found.schema)

    order = ["hash", "message_id", F.col("level").desc()]
    ranged = each.filter("message_id is not null").repartitionByRange(*order).sortWithinPartitions(*order)
    kind = "part int, message_id long, level int, hash long, chars int, author_id long"
    found = keep(ranged.select("message_id", "level", "hash", "chars").mapInArrow(search, kind))
    last, carried = None, []
    for end in found.filter("level = 0").orderBy("part").collect():
        if last:
            carried.append((end["part"], *last))
        if end["author_id"] is not None:
            last = end["hash"], end["author_id"]
    before = each.sparkSession.createDataFrame(carried, "part int, hash long, before_id long")
    return found.filter("level > 0").join(F.broadcast(before), ["part", "hash"], "left").select(
        "message_id", "level", "chars", F.coalesce("author_id", "before_id").alias("author_id")
    ).filter("author_id is not null")


def link_quotations(messages: DataFrame) -> DataFrame:
    """Return conversation_id, message_id, parent_id and own text of every message.

    ``messages`` has message_id (long, ascending with time) and text; other
    columns are ignored. A quoted passage stands for the latest earlier message
    that wrote it, however short it is. The parent is the one whose passage, quoted at the
    first level, is longest; ties go to the latest. Deeper levels are older messages' quotes
    and serve only where the first level names no one. A message without a known
    quote starts a conversation, whose id is its first message's. Rows are
    sorted by conversation and message, so replies follow what they answer.
    Null and empty texts, and messages that only quote, have an empty own text.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            own, found = [], []
            for text in batch.column("text").to_pylist():
                runs = by_level(text)
                own.append("\n".join(t for level, t in runs if not level).strip())
                levels: dict[tuple[int, int], int] = {(0, h): n for h, n in passages(own[-1]).items()}
                for level, quoted in runs:
                    if level:
                        levels |= {(level, h): n for h, n in passages(quoted).items()}
                found.append([{"level": level, "hash": h, "chars": n} for (level, h), n in levels.items()])
            kind = pa.list_(pa.struct({"level": pa.int32(), "hash": pa.int64(), "chars": pa.int32()}))
            yield pa.record_batch([batch.column("message_id"), pa.array(own), pa.array(found, kind)], ["message_id", "own", "passages"])

    kind = "message_id long, own string, passages array<struct<level int, hash long, chars int>>"
    parsed = keep(messages.select(F.col("message_id").cast("long"), "text").mapInArrow(read, kind))
    each = parsed.select("message_id", F.inline("passages"))
    best = F.max(F.struct(-F.col("level"), "chars", "author_id"))["author_id"]
    parents = keep(latest_authors(each).groupBy("message_id").agg(best.alias("parent_id")))
    chains = components(parents.select(F.col("message_id").alias("a"), F.col("parent_id").alias("b")))
    named = parents.join(chains.withColumnRenamed("node", "message_id"), "message_id", "right")
    out = parsed.drop("passages").join(named, "message_id", "left").select(
        F.coalesce("component", "message_id").alias("conversation_id"), "message_id", "parent_id", F.col("own").alias("text")
    )
    return out.repartitionByRange("conversation_id", "message_id").sortWithinPartitions("conversation_id", "message_id")
